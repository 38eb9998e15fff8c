-- One row per file and string, number or boolean in it, found by descending one level at a time.
-- uses: object_files
WITH RECURSIVE nodes AS (
    SELECT file_path, modified_at, []::VARCHAR[] AS keys, []::BIGINT[] AS indexes, try_cast(content AS JSON) AS node
    FROM object_files
    UNION ALL
    SELECT file_path, modified_at,
        CASE WHEN key IS NULL THEN keys ELSE list_append(keys, key) END,
        CASE WHEN key IS NULL THEN list_append(indexes, place - 1) ELSE indexes END,
        child
    FROM (
        SELECT * EXCLUDE (names, children),
            unnest(names) AS key, generate_subscripts(children, 1) AS place, unnest(children) AS child
        FROM (
            SELECT * EXCLUDE (node), json_keys(node) AS names, json_extract(node, '$.*') || json_extract(node, '$[*]') AS children
            FROM nodes
        )
    )
)
SELECT file_path, modified_at, node, json_type(node) AS kind,
    regexp_replace(array_to_string(keys, '_'), '[\t-\r\x{85}\p{Z}]', '.', 'g') AS column_name,
    coalesce(array_to_string(indexes, '.'), '') AS positions
FROM nodes
WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL')
