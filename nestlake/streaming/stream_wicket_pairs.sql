-- The pairs of wickets of one innings within five minutes.
-- uses: first_reports
WITH wickets AS (FROM first_reports WHERE wicket_kind <> 'retired hurt')
SELECT a.event_id AS first_event_id, b.event_id AS second_event_id, match_id, innings_no,
    a.player_out AS first_out, b.player_out AS second_out,
    (epoch_us(b.bowled_at) - epoch_us(a.bowled_at)) // 1000000 AS gap_seconds
FROM wickets a JOIN wickets b USING (match_id, innings_no)
WHERE b.bowled_at > a.bowled_at AND b.bowled_at <= a.bowled_at + INTERVAL 300 SECONDS
