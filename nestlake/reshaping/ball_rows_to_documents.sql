-- The distinct CSV rows nested by innings and over.
SELECT match_id, innings_no, min(team) AS team, list({'over': "over", 'deliveries': deliveries} ORDER BY "over") AS overs
FROM (
    SELECT match_id, innings_no, "over", min(batting_team) AS team,
        list(
            {'ball_no': ball_no, 'batter': striker, 'bowler': bowler, 'runs': runs}
            ORDER BY ball_no, striker NULLS FIRST, bowler NULLS FIRST, runs NULLS FIRST
        ) AS deliveries
    FROM (
        SELECT DISTINCT *, try_cast(innings AS INT) AS innings_no,
            try_cast(split_part(ball, '.', 1) AS INT) AS "over", try_cast(split_part(ball, '.', 2) AS INT) AS ball_no,
            try_cast(regexp_extract(runs_off_bat, '^ *(\d{1,9}) *$', 1) AS INT) AS runs
        FROM ball_rows
        WHERE match_id IS NOT NULL AND regexp_full_match(innings, '\d{1,9}') AND regexp_full_match(ball, '\d{1,9}\.\d{1,9}')
    )
    GROUP BY match_id, innings_no, "over"
)
GROUP BY match_id, innings_no
