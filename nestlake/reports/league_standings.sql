-- The points table of each competition and season.
-- uses: dated_matches
SELECT event_name, season, team, count(*) AS played, count(*) FILTER (winner = team) AS won,
    count(*) FILTER (winner = opponent) AS lost, played - won - lost AS undecided, 2 * won + undecided AS points,
    rank() OVER (PARTITION BY event_name, season ORDER BY points DESC, won DESC)::INT AS rank
FROM (
    SELECT info.event.name AS event_name, season, info.outcome.winner,
        unnest(teams) AS team, unnest(list_reverse(teams)) AS opponent
    FROM dated_matches
    WHERE len(teams) = 2 AND event_stage = 'League' AND info.event.name IS NOT NULL AND season IS NOT NULL
)
GROUP BY event_name, season, team
