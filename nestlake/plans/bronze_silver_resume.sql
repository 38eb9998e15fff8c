-- The silver table of one unbroken run, summed by season.
-- uses: silver_load
SELECT season, count(DISTINCT Match_id) AS matches, count(*) AS row_count, coalesce(sum(runs_total), 0)::BIGINT AS runs_total
FROM silver_load
GROUP BY season
