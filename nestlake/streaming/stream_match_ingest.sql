-- One row per readable file and delivery.
-- uses: file_deliveries
SELECT file_path, match_id, innings_no,
    row_number() OVER (PARTITION BY file_path, innings_no ORDER BY over_pos, ball_no)::INT AS delivery_no,
    team, "over", d.batter, d.bowler, d.runs.batter AS runs_batter, d.runs.total AS runs_total,
    coalesce(d.extras.byes, 0) AS extras_byes, coalesce(d.extras.legbyes, 0) AS extras_legbyes,
    coalesce(d.extras.noballs, 0) AS extras_noballs, coalesce(d.extras.penalty, 0) AS extras_penalty,
    coalesce(d.extras.wides, 0) AS extras_wides, event_stage, season
FROM file_deliveries
