-- Each season's current files, and whether those differ from the ones before 2017.
-- uses: readable_files
WITH ranked AS (
    SELECT *, modified_at < TIMESTAMP '2017-01-01' AS early,
        row_number() OVER (PARTITION BY match_id ORDER BY revision DESC, modified_at DESC, file_path DESC) AS place
    FROM readable_files
), marked AS (
    SELECT *, place = 1 AS current_now,
        place IS NOT DISTINCT FROM min(place) FILTER (early) OVER (PARTITION BY match_id) AS current_before
    FROM ranked
)
SELECT season, count(*) FILTER (current_now) AS matches, (sum(len(balls)) FILTER (current_now))::BIGINT AS deliveries,
    coalesce(sum(list_sum([b.runs.total FOR b IN balls])) FILTER (current_now), 0)::BIGINT AS runs,
    bool_or(current_now <> current_before) AS rewritten
FROM marked
GROUP BY season
HAVING bool_or(current_now)
