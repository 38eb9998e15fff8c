-- The distinct valid CSV rows, trimmed and typed.
WITH trimmed AS (SELECT nullif(trim(COLUMNS(*), ' '), '') FROM ball_rows)
SELECT DISTINCT match_id, season, try_cast(start_date AS DATE) AS start_date, venue, try_cast(innings AS INT) AS innings,
    try_cast(split_part(ball, '.', 1) AS INT) AS over_no, try_cast(split_part(ball, '.', 2) AS INT) AS ball_no,
    batting_team, bowling_team, striker, non_striker, bowler,
    coalesce(try_cast(COLUMNS('^(runs_off_bat|extras|wides|noballs|byes|legbyes|penalty)$') AS INT), 0) AS "\1",
    wicket_type, player_dismissed, other_wicket_type, other_player_dismissed
FROM trimmed
WHERE COLUMNS('^(match_id|batting_team|striker|bowler)$') IS NOT NULL
    AND regexp_full_match(start_date, '\d{4}-\d\d-\d\d') AND start_date >= '0001' AND try_cast(start_date AS DATE) IS NOT NULL
    AND regexp_full_match(COLUMNS('^(innings|runs_off_bat|extras)$'), '\d{1,9}')
    AND regexp_full_match(coalesce(COLUMNS('^(wides|noballs|byes|legbyes|penalty)$'), '0'), '\d{1,9}')
    AND regexp_full_match(ball, '\d{1,9}\.\d{1,9}')
