-- Each player's dismissals in the field per season.
-- uses: doc_wickets, dated_matches
SELECT season, fielder, count(*) FILTER (kind LIKE 'caught%') AS catches, count(*) FILTER (kind = 'stumped') AS stumpings,
    count(*) FILTER (kind = 'run out') AS run_outs, count(*) AS dismissals
FROM (
    SELECT match_id, innings_no, wicket_no, w.kind, unnest([f.name FOR f IN w.fielders]) AS fielder
    FROM doc_wickets
    WHERE w.kind IN ('caught', 'stumped', 'run out')
    UNION
    SELECT match_id, innings_no, wicket_no, w.kind, d.bowler FROM doc_wickets WHERE w.kind = 'caught and bowled'
)
JOIN dated_matches USING (match_id)
WHERE fielder IS NOT NULL
GROUP BY ALL
