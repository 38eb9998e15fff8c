-- One row per file and value.
-- uses: json_leaves
SELECT file_path, column_name, positions,
    CASE WHEN kind = 'VARCHAR' THEN node ->> '$' END AS text_value,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(node AS DOUBLE) END AS number_value,
    CASE WHEN kind = 'BOOLEAN' THEN try_cast(node AS BOOLEAN) END AS bool_value
FROM json_leaves
