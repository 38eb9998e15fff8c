-- The final score of each innings in the feed, beside that in the archive.
-- uses: stream_live_score, innings_totals
SELECT match_id, innings_no,
    CASE
        WHEN a.runs IS NULL THEN 'only_feed'
        WHEN f.runs = a.runs AND f.wickets = a.wickets AND f.legal_balls = a.legal_balls THEN 'equal'
        ELSE 'different'
    END AS status,
    f.runs AS feed_runs, a.runs AS doc_runs, f.wickets AS feed_wickets, a.wickets AS doc_wickets,
    f.legal_balls AS feed_legal_balls, a.legal_balls AS doc_legal_balls
FROM stream_live_score f LEFT JOIN innings_totals a USING (match_id, innings_no)
