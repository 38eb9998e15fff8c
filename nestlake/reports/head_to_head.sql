-- One row per pair of teams.
-- uses: dated_matches
SELECT teams[1] AS Team_A, teams[2] AS Team_B, count(*) AS matches,
    count(*) FILTER (info.outcome.winner = teams[1]) AS wins_a, count(*) FILTER (info.outcome.winner = teams[2]) AS wins_b,
    matches - wins_a - wins_b AS undecided,
    last(match_id ORDER BY match_date NULLS FIRST, match_id) AS last_match_id, max(match_date) AS last_date,
    last(info.outcome.winner ORDER BY match_date NULLS FIRST, match_id) AS last_winner
FROM dated_matches
WHERE len(teams) = 2
GROUP BY Team_A, Team_B
