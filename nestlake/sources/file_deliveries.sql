-- One row per readable file and delivery d.
-- uses: readable_files
SELECT * EXCLUDE (o), o."over", generate_subscripts(o.deliveries, 1)::INT AS ball_no, unnest(o.deliveries) AS d
FROM (
    SELECT * EXCLUDE (i), i.team, generate_subscripts(i.overs, 1)::INT AS over_pos, unnest(i.overs) AS o
    FROM (
        SELECT file_path, match_id, season, coalesce(info.event.stage, 'League') AS event_stage,
            generate_subscripts(innings, 1)::INT AS innings_no, unnest(innings) AS i
        FROM readable_files
    )
)
