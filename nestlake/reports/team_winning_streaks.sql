-- Each team's wins, grouped by how many other results came before them.
-- uses: dated_matches
WITH results AS (
    SELECT *, team IS NOT DISTINCT FROM winner AS won,
        sum((NOT won)::INT) OVER (PARTITION BY team ORDER BY match_date, match_id) AS breaks
    FROM (SELECT match_id, match_date, info.outcome.winner, unnest(teams) AS team FROM dated_matches)
    WHERE match_date IS NOT NULL
)
SELECT team, sum(played)::BIGINT AS matches, sum(streak)::BIGINT AS wins, max(streak) AS longest_streak,
    first(first_win ORDER BY streak DESC, breaks) AS streak_start, first(last_win ORDER BY streak DESC, breaks) AS streak_end,
    last(streak ORDER BY breaks) AS current_streak
FROM (
    SELECT team, breaks, count(*) AS played, count(*) FILTER (won) AS streak,
        min(match_date) FILTER (won) AS first_win, max(match_date) FILTER (won) AS last_win
    FROM results
    GROUP BY ALL
)
GROUP BY team
