-- The deliveries and runs of each match in the archive and in the CSV export.
-- uses: doc_deliveries, clean_balls
SELECT match_id,
    CASE
        WHEN c.match_id IS NULL THEN 'only_docs'
        WHEN a.match_id IS NULL THEN 'only_csv'
        WHEN doc_deliveries = csv_deliveries AND doc_runs = csv_runs THEN 'equal'
        ELSE 'different'
    END AS status,
    doc_deliveries, csv_deliveries, doc_runs, csv_runs
FROM (
    SELECT match_id, count(total) AS doc_deliveries, coalesce(sum(total), 0)::BIGINT AS doc_runs
    FROM match_docs LEFT JOIN doc_deliveries USING (match_id)
    GROUP BY match_id
) a
FULL JOIN (
    SELECT match_id, count(*) AS csv_deliveries, sum(runs_off_bat + extras)::BIGINT AS csv_runs
    FROM clean_balls
    WHERE match_id IS NOT NULL
    GROUP BY match_id
) c USING (match_id)
