-- The distinct CSV rows without headers, with their runs as numbers.
SELECT * EXCLUDE (runs_off_bat, extras, wides, noballs, byes, legbyes, penalty),
    coalesce(
        try_cast(regexp_extract(COLUMNS('^(runs_off_bat|extras|wides|noballs|byes|legbyes|penalty)$'), '^ *(\d{1,9}) *$', 1) AS BIGINT),
        0
    ) AS "\1"
FROM (SELECT DISTINCT * FROM ball_rows WHERE match_id IS DISTINCT FROM 'match_id')
