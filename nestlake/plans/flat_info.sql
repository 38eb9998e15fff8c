-- The meta and info sections of every readable file, flattened.
-- uses: readable_files
SELECT file_path, match_id AS Match_id,
    meta.created AS meta_created, meta.data_version AS meta_data_version, meta.revision AS meta_revision,
    info.balls_per_over AS info_balls_per_over, info.city AS info_city, info_dates,
    info.event.match_number AS info_event_match_number, info.event.name AS info_event_name,
    info.event.stage AS info_event_stage, info.gender AS info_gender, info.match_type AS info_match_type,
    info_officials_reserve_umpires, info_officials_umpires,
    info.outcome."by".runs AS info_outcome_by_runs, info.outcome."by".wickets AS info_outcome_by_wickets,
    info.outcome.result AS info_outcome_result, info.outcome.winner AS info_outcome_winner,
    info.overs AS info_overs, info_player_of_match, info.team_type AS info_team_type,
    unnest(coalesce(nullif(info.teams, []), [NULL])) AS info_teams,
    info.toss.decision AS info_toss_decision, info.toss.winner AS info_toss_winner, info.venue AS info_venue
FROM (SELECT *, unnest(coalesce(nullif(info.player_of_match, []), [NULL])) AS info_player_of_match
FROM (SELECT *, unnest(coalesce(nullif(info.officials.umpires, []), [NULL])) AS info_officials_umpires
FROM (SELECT *, unnest(coalesce(nullif(info.officials.reserve_umpires, []), [NULL])) AS info_officials_reserve_umpires
FROM (SELECT file_path, match_id, meta, info, unnest(coalesce(nullif(info.dates, []), [NULL])) AS info_dates
FROM readable_files))))
