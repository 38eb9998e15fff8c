-- The ball on which each team's running total reaches each thousand.
WITH balls AS (
    SELECT batting_team, try_cast(start_date AS DATE) AS start_date, match_id, try_cast(innings AS INT) AS innings,
        try_cast(split_part(ball, '.', 1) AS INT) AS over_no, try_cast(split_part(ball, '.', 2) AS INT) AS ball_no,
        max(list_sum([try_cast(regexp_extract(n, '^ *(\d{1,9}) *$', 1) AS INT) FOR n IN ['0', runs_off_bat, extras]])) AS runs
    FROM ball_rows
    WHERE regexp_full_match(start_date, '\d{4}-\d\d-\d\d') AND start_date >= '0001'
        AND regexp_full_match(innings, '\d+') AND regexp_full_match(ball, '\d+\.\d+')
    GROUP BY ALL
), totals AS (
    SELECT *, (sum(runs) OVER history)::BIGINT AS total_runs, row_number() OVER history AS balls_taken
    FROM balls
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW history AS (PARTITION BY batting_team ORDER BY start_date, match_id, innings, over_no, ball_no)
)
SELECT batting_team, 1000 * unnest(generate_series((total_runs - runs::BIGINT) // 1000 + 1, total_runs // 1000)) AS milestone,
    start_date, match_id, innings, over_no, ball_no, total_runs, balls_taken
FROM totals
