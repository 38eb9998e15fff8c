-- The archive after each match's best file was merged into it.
-- uses: readable_files, doc_deliveries
WITH winners AS (
    SELECT match_id, CASE WHEN a.match_id IS NULL THEN 'inserted' ELSE 'updated' END AS action, file_path, revision,
        f.info.venue, len(balls) AS deliveries, coalesce(list_sum([b.runs.total FOR b IN balls]), 0)::BIGINT AS runs
    FROM (
        FROM readable_files
        QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY revision DESC, modified_at DESC, file_path DESC) = 1
    ) f
    LEFT JOIN match_docs a USING (match_id)
    WHERE a.match_id IS NULL OR revision > coalesce(a.meta.revision, 0)
)
FROM winners
UNION ALL
SELECT match_id, 'kept', NULL, coalesce(meta.revision, 0), info.venue, count(total), coalesce(sum(total), 0)::BIGINT
FROM match_docs LEFT JOIN doc_deliveries USING (match_id)
WHERE match_id NOT IN (SELECT match_id FROM winners)
GROUP BY ALL
