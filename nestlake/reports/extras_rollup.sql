-- Extras per season and bowling team, per season, and in all.
-- uses: clean_balls
SELECT CASE grouping(season, bowling_team) WHEN 0 THEN 'team' WHEN 1 THEN 'season' ELSE 'all' END AS level,
    season, bowling_team, count(*) AS deliveries,
    sum(COLUMNS('^(wides|noballs|byes|legbyes|penalty)$'))::BIGINT AS "\1",
    sum(wides + noballs + byes + legbyes + penalty)::BIGINT AS total
FROM clean_balls
GROUP BY ROLLUP (season, bowling_team)
HAVING count(*) > 0
