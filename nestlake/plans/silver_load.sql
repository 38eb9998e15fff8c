-- Each innings row, as often as bronze repeats it, with each distinct info row of its match.
-- uses: flat_info, short_facts, match_slots
WITH info AS (
    SELECT DISTINCT * EXCLUDE (officials_umpires, teams) FROM (SELECT Match_id, COLUMNS('^info_(.*)$') AS "\1" FROM flat_info)
)
SELECT * EXCLUDE (file_path) REPLACE (coalesce(event_stage, 'League') AS event_stage),
    CASE WHEN regexp_full_match(dates, '\d{4}-\d\d-\d\d') AND dates >= '0001' THEN year(try_cast(dates AS DATE))::INT END AS season
FROM (SELECT Match_id, file_path FROM flat_info)
JOIN short_facts USING (file_path)
JOIN info USING (Match_id)
JOIN match_slots USING (Match_id)
