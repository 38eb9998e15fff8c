-- Each season's runs by the strikers' listed nationality.
-- uses: career_batting_clean, clean_balls
WITH codes AS (
    SELECT name, CASE WHEN count(DISTINCT code) > 1 THEN 'ambiguous' ELSE min(code) END AS code
    FROM (SELECT lower(trim(Player, ' ')) AS name, string_split(Nationality, '/')[-1] AS code FROM career_batting_clean)
    WHERE regexp_full_match(code, '[A-Z]+')
    GROUP BY name
)
SELECT season, coalesce(code, 'unknown') AS nationality, count(DISTINCT lower(trim(striker, ' '))) AS players,
    count(*) AS deliveries, sum(runs_off_bat)::BIGINT AS runs
FROM clean_balls LEFT JOIN codes ON name = lower(trim(striker, ' '))
WHERE striker IS NOT NULL
GROUP BY ALL
