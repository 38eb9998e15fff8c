-- The distinct first reports that stand and have a time.
SELECT DISTINCT *, coalesce(runs_batter, 0)::BIGINT + coalesce(runs_extras, 0) AS total
FROM ball_feed
WHERE revision = 1 AND voided IS NOT TRUE AND bowled_at IS NOT NULL
