-- The runs per delivery of every striker and bowler who met from 2016 on.
-- uses: clean_balls
SELECT striker, bowler, count(*) AS deliveries, avg(runs_off_bat) AS actual_rate
FROM clean_balls
WHERE striker IS NOT NULL AND bowler IS NOT NULL AND regexp_matches(season, '^\d{4}') AND season >= '2016'
GROUP BY ALL
