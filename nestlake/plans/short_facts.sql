-- The flattened innings with short names and filled extras.
-- uses: flat_innings
SELECT file_path,
    COLUMNS('^innings_(team|super_over|target_.*|powerplays_.*)$') AS "\1",
    innings_overs_over AS "over",
    COLUMNS('^innings_overs_deliveries_(batter|bowler|non_striker|runs_.*)$') AS "\1",
    coalesce(COLUMNS('^innings_overs_deliveries_(extras_.*)$'), 0) AS "\1",
    COLUMNS('^innings_overs_deliveries_wickets_(.*)$') AS "\1"
FROM flat_innings
