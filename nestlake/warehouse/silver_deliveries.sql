-- One row per delivery, with its match's details.
-- uses: doc_deliveries, doc_innings, dated_matches
SELECT match_id, innings_no, delivery_no, team, "over", ball_no, d.batter, d.bowler, d.non_striker,
    d.runs.batter AS runs_batter, d.runs.extras AS runs_extras, d.runs.total AS runs_total,
    coalesce(d.extras.byes, 0) AS extras_byes, coalesce(d.extras.legbyes, 0) AS extras_legbyes,
    coalesce(d.extras.noballs, 0) AS extras_noballs, coalesce(d.extras.penalty, 0) AS extras_penalty,
    coalesce(d.extras.wides, 0) AS extras_wides,
    coalesce(len(d.wickets), 0)::INT AS wicket_count, d.wickets[1].kind AS kind, d.wickets[1].player_out AS player_out,
    event_stage, info.venue, teams[1] AS Team_A, teams[2] AS Team_B, umpires[1] AS umpire_1, umpires[2] AS umpire_2, season
FROM doc_deliveries JOIN doc_innings USING (match_id, innings_no) JOIN dated_matches USING (match_id)
