-- The current message of each ball in the whole feed.
FROM ball_feed
QUALIFY row_number() OVER (
    PARTITION BY match_id, innings_no, over_no, ball_no ORDER BY revision DESC, sent_at DESC, event_id DESC
) = 1
