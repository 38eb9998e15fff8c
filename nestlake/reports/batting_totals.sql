-- Each striker's runs per match.
SELECT match_id, batting_team, striker, season,
    sum(try_cast(runs_off_bat AS DOUBLE)) FILTER (regexp_full_match(runs_off_bat, ' *[+-]?(\d+\.?\d*|\.\d+) *')) AS runs
FROM (SELECT nullif(COLUMNS(*), '') FROM ball_rows)
WHERE match_id IS DISTINCT FROM 'match_id'
GROUP BY ALL
ORDER BY match_id NULLS FIRST, batting_team NULLS FIRST
