-- The top ten ranks of each season's two boards.
-- uses: clean_balls
SELECT *, rank() OVER (PARTITION BY season, board ORDER BY total DESC)::INT AS rank
FROM (
    SELECT season, 'runs' AS board, striker AS player, sum(runs_off_bat)::BIGINT AS total FROM clean_balls GROUP BY ALL
    UNION ALL
    SELECT season, 'wickets', bowler, count(*)
    FROM clean_balls
    WHERE wicket_type IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')
    GROUP BY ALL
)
WHERE season IS NOT NULL AND player IS NOT NULL AND total > 0
QUALIFY rank <= 10
