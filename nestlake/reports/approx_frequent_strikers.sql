-- The strikers on at least one delivery in five hundred, by counting every name.
SELECT striker, count(*) AS deliveries, sum(count(*)) OVER ()::BIGINT AS total_deliveries
FROM ball_rows
WHERE striker IS NOT NULL AND match_id IS DISTINCT FROM 'match_id'
GROUP BY striker
QUALIFY 500 * deliveries >= total_deliveries
