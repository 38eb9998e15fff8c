-- Each distinct message with its match's details.
SELECT event_id, match_id, batter, bowled_at, coalesce(runs_batter, 0)::BIGINT + coalesce(runs_extras, 0) AS runs,
    sent_at > bowled_at + INTERVAL 10 MINUTES AS is_late, m.match_id IS NOT NULL AS known_match, info.venue, info.match_type,
    CASE WHEN known_match THEN coalesce(info.event.stage, 'League') END AS event_stage
FROM (SELECT DISTINCT * FROM ball_feed) LEFT JOIN match_docs m USING (match_id)
