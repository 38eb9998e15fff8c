-- The files of each match that differ from the one before.
-- uses: readable_files
SELECT match_id, row_number() OVER arrival::INT AS version_no, file_path, revision,
    modified_at AS valid_from, lead(modified_at) OVER arrival AS valid_to, max(revision) OVER arrival > revision AS stale
FROM (
    FROM readable_files
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY match_id ORDER BY modified_at, file_path)
)
WINDOW arrival AS (PARTITION BY match_id ORDER BY modified_at, file_path)
