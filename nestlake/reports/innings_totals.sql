-- One row per innings.
-- uses: doc_innings, doc_overs, doc_deliveries
SELECT match_id, innings_no, team, coalesce(sum(o.runs), 0)::BIGINT AS runs, coalesce(sum(o.extras), 0)::BIGINT AS extras,
    coalesce(sum(o.wickets), 0)::BIGINT AS wickets, coalesce(sum(balls), 0)::BIGINT AS legal_balls,
    6 * sum(o.runs) / nullif(sum(balls), 0) AS run_rate,
    count(*) FILTER (over_pos < len(overs) AND balls <> 6) AS odd_overs
FROM doc_innings
LEFT JOIN (
    SELECT match_id, innings_no, over_pos, sum(total) AS runs, sum(d.runs.extras) AS extras, sum(lost) AS wickets,
        count(*) FILTER (legal) AS balls
    FROM doc_overs LEFT JOIN doc_deliveries USING (match_id, innings_no, over_pos)
    GROUP BY ALL
) o USING (match_id, innings_no)
GROUP BY match_id, innings_no, team
