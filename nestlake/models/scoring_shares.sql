-- How the deliveries of each striker with at least sixty of them divide by their runs.
-- uses: clean_balls
SELECT striker, count(*) AS deliveries, count(*) FILTER (runs_off_bat = 0) / deliveries AS dot_share,
    count(*) FILTER (runs_off_bat BETWEEN 1 AND 3) / deliveries AS run_share,
    count(*) FILTER (runs_off_bat = 4) / deliveries AS four_share, count(*) FILTER (runs_off_bat = 6) / deliveries AS six_share
FROM clean_balls
WHERE striker IS NOT NULL
GROUP BY striker
HAVING deliveries >= 60
