-- One row per striker and bowler.
-- uses: clean_balls
SELECT striker, bowler, count(DISTINCT match_id) AS matches, count(*) FILTER (wides = 0) AS balls,
    sum(runs_off_bat)::BIGINT AS runs,
    count(*) FILTER (
        player_dismissed = striker AND wicket_type IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')
    ) AS dismissals,
    100 * runs / nullif(balls, 0) AS strike_rate
FROM clean_balls
WHERE striker IS NOT NULL AND bowler IS NOT NULL
GROUP BY striker, bowler
