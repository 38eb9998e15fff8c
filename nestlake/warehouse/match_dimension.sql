-- One row per match.
-- uses: dated_matches
SELECT match_id, match_date AS start_date, list_max(days) AS end_date, season,
    teams[1] AS Team_A, teams[2] AS Team_B, umpires[1] AS umpire_1, umpires[2] AS umpire_2,
    info.event.name AS event_name, event_stage, info.match_type, info.gender, info.team_type, info.venue, info.city,
    info.toss.winner AS toss_winner, info.toss.decision AS toss_decision,
    info.outcome.winner AS outcome_winner, info.outcome.result AS outcome_result,
    info.outcome."by".runs AS outcome_by_runs, info.outcome."by".wickets AS outcome_by_wickets
FROM dated_matches
