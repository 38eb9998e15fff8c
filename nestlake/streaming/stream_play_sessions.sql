-- Each match's first reports, cut wherever more than ten minutes pass.
-- uses: first_reports
SELECT match_id, min(bowled_at) AS session_start, max(bowled_at) AS session_end, count(*) AS deliveries, sum(total)::BIGINT AS runs
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY match_id ORDER BY bowled_at) AS session_no
    FROM (
        SELECT *, bowled_at > lag(bowled_at) OVER (PARTITION BY match_id ORDER BY bowled_at) + INTERVAL 10 MINUTES AS after_pause
        FROM first_reports
    )
)
GROUP BY match_id, session_no
