-- Each ball once, every over from the most trusted source that has it.
-- uses: doc_deliveries, ball_csv_typed_load, stream_ball_upsert
WITH balls AS (
    (
        SELECT match_id, innings_no, "over" AS over_no, ball_no, 'archive' AS source, d.batter, d.bowler,
            d.runs.batter AS runs_batter, d.runs.extras AS runs_extras,
            d.wickets[1].kind AS wicket_kind, d.wickets[1].player_out AS player_out
        FROM doc_deliveries
        WHERE "over" IS NOT NULL
        QUALIFY over_pos = min(over_pos) OVER (PARTITION BY match_id, innings_no, "over")
    )
    UNION ALL
    SELECT match_id, innings, over_no, ball_no, 'csv', striker, bowler, runs_off_bat, extras, wicket_type, player_dismissed
    FROM ball_csv_typed_load
    UNION ALL
    SELECT match_id, innings_no, over_no, ball_no, 'feed', batter, bowler, runs_batter, runs_extras, wicket_kind, player_out
    FROM stream_ball_upsert
)
SELECT * FROM balls
QUALIFY source = min(source) OVER (PARTITION BY match_id, innings_no, over_no) AND row_number() OVER (
    PARTITION BY match_id, innings_no, over_no, ball_no, source
    ORDER BY batter, bowler, runs_batter, runs_extras, wicket_kind, player_out
) = 1
