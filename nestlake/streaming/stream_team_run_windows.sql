-- Each first report counted in its three half-hour windows.
-- uses: first_reports
SELECT batting_team, window_start, window_start + INTERVAL 30 MINUTES AS window_end, count(*) AS deliveries,
    sum(total)::BIGINT AS runs, count(*) FILTER (wicket_kind <> 'retired hurt') AS wickets
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTES, bowled_at) - to_minutes(unnest([0, 10, 20])) AS window_start FROM first_reports)
WHERE batting_team IS NOT NULL
GROUP BY ALL
