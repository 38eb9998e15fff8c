-- One row per flattened column in any file.
-- uses: json_leaves
SELECT column_name,
    CASE
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        ELSE 'string'
    END AS data_type,
    count(*) AS leaves, count(DISTINCT file_path) AS files, min(modified_at) AS first_seen
FROM json_leaves
GROUP BY column_name
