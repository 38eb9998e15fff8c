-- The places at which a file and its archived match differ.
-- uses: readable_files, file_deliveries, doc_deliveries
SELECT file_path, match_id, innings_no, over_pos, ball_no,
    CASE WHEN a.ball_no IS NULL THEN 'added' WHEN f.ball_no IS NULL THEN 'removed' ELSE 'changed' END AS change,
    a.d.batter AS old_batter, f.d.batter AS new_batter, a.d.bowler AS old_bowler, f.d.bowler AS new_bowler,
    a.d.runs.total AS old_runs, f.d.runs.total AS new_runs
FROM (SELECT file_path, doc_deliveries.* FROM doc_deliveries JOIN readable_files USING (match_id)) a
FULL JOIN (FROM file_deliveries SEMI JOIN match_docs USING (match_id)) f
    USING (file_path, match_id, innings_no, over_pos, ball_no)
WHERE change <> 'changed' OR (old_batter, old_bowler, old_runs) IS DISTINCT FROM (new_batter, new_bowler, new_runs)
