-- One row per match and rule that it breaks.
-- uses: dated_matches, doc_overs, doc_deliveries, doc_lineups
SELECT match_id, rule, count(*) AS violations
FROM (
    SELECT match_id, 'teams' AS rule FROM dated_matches WHERE len(teams) IS DISTINCT FROM 2
    UNION ALL
    SELECT match_id, 'dates' FROM dated_matches
    WHERE coalesce(len(info.dates), 0) = 0 OR list_count(days) < len(info.dates)
    UNION ALL
    SELECT match_id, 'runs_total' FROM doc_deliveries WHERE (d.runs.batter + d.runs.extras = d.runs.total) IS NOT TRUE
    UNION ALL
    SELECT match_id, 'extras_sum' FROM doc_deliveries
    WHERE list_sum([0, d.extras.byes, d.extras.legbyes, d.extras.noballs, d.extras.penalty, d.extras.wides])
        <> coalesce(d.runs.extras, 0)
    UNION ALL
    SELECT match_id, 'missing_name' FROM doc_deliveries WHERE d.batter IS NULL OR d.bowler IS NULL
    UNION ALL
    SELECT match_id, 'unlisted_batter'
    FROM (SELECT match_id, d.batter AS player FROM doc_deliveries) ANTI JOIN doc_lineups USING (match_id, player)
    WHERE player IS NOT NULL
    UNION ALL
    SELECT match_id, 'repeated_over' FROM doc_overs WHERE "over" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, innings_no, "over") > 1
)
GROUP BY ALL
