-- The innings section of every readable file, flattened.
-- uses: readable_files
SELECT file_path, team AS innings_team, super_over AS innings_super_over,
    target.overs AS innings_target_overs, target.runs AS innings_target_runs,
    p."from" AS innings_powerplays_from, p."to" AS innings_powerplays_to, p.type AS innings_powerplays_type,
    "over" AS innings_overs_over,
    d.batter AS innings_overs_deliveries_batter,
    d.bowler AS innings_overs_deliveries_bowler,
    d.non_striker AS innings_overs_deliveries_non_striker,
    d.runs.batter AS innings_overs_deliveries_runs_batter,
    d.runs.extras AS innings_overs_deliveries_runs_extras,
    d.runs.total AS innings_overs_deliveries_runs_total,
    d.extras.byes AS innings_overs_deliveries_extras_byes,
    d.extras.legbyes AS innings_overs_deliveries_extras_legbyes,
    d.extras.noballs AS innings_overs_deliveries_extras_noballs,
    d.extras.penalty AS innings_overs_deliveries_extras_penalty,
    d.extras.wides AS innings_overs_deliveries_extras_wides,
    w.kind AS innings_overs_deliveries_wickets_kind,
    w.player_out AS innings_overs_deliveries_wickets_player_out,
    f.name AS innings_overs_deliveries_wickets_fielders_name,
    r."in" AS innings_overs_deliveries_replacements_role_in,
    r."out" AS innings_overs_deliveries_replacements_role_out,
    r.reason AS innings_overs_deliveries_replacements_role_reason
FROM (SELECT *, unnest(coalesce(nullif(powerplays, []), [NULL])) AS p
FROM (SELECT *, unnest(coalesce(nullif(d.replacements.role, []), [NULL])) AS r
FROM (SELECT *, unnest(coalesce(nullif(w.fielders, []), [NULL])) AS f
FROM (SELECT *, unnest(coalesce(nullif(d.wickets, []), [NULL])) AS w
FROM (SELECT * EXCLUDE (o), o."over", unnest(coalesce(nullif(o.deliveries, []), [NULL])) AS d
FROM (SELECT file_path, i.team, i.super_over, i.target, i.powerplays, unnest(coalesce(nullif(i.overs, []), [NULL])) AS o
FROM (SELECT file_path, unnest(coalesce(nullif(innings, []), [NULL])) AS i
FROM readable_files)))))))
