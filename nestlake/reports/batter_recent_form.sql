-- Each batter's runs per match, with windows over the earlier ones.
-- uses: doc_deliveries, dated_matches
SELECT *, (sum(runs) OVER career - runs)::BIGINT AS career_runs_before,
    avg(runs) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS mean_last_5,
    coalesce(sum(runs) OVER (
        PARTITION BY batter ORDER BY match_date RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    ), 0)::BIGINT AS runs_last_365_days
FROM (
    SELECT d.batter, match_id, match_date, coalesce(sum(d.runs.batter), 0)::BIGINT AS runs
    FROM doc_deliveries JOIN dated_matches USING (match_id)
    WHERE d.batter IS NOT NULL AND match_date IS NOT NULL
    GROUP BY ALL
)
WINDOW career AS (PARTITION BY batter ORDER BY match_date, match_id)
