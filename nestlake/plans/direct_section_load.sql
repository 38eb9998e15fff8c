-- Each innings row with each distinct, narrowed info row of its match.
-- uses: flat_info, short_facts, match_slots
WITH info AS (
    SELECT DISTINCT * EXCLUDE (
        officials_umpires, teams, balls_per_over, match_type, gender, team_type, officials_reserve_umpires
    )
    FROM (SELECT Match_id, COLUMNS('^info_(.*)$') AS "\1" FROM flat_info)
)
SELECT * EXCLUDE (file_path) REPLACE (coalesce(event_stage, 'League') AS event_stage)
FROM (SELECT DISTINCT Match_id, file_path FROM flat_info)
JOIN short_facts USING (file_path)
JOIN info USING (Match_id)
JOIN match_slots USING (Match_id)
