-- The status of each file, and the size of the match in a readable one.
-- uses: readable_files, file_listing
SELECT file_path, l.match_id,
    CASE
        WHEN r.file_path IS NOT NULL THEN 'ok'
        WHEN regexp_full_match(coalesce(f.content, ''), '[\t-\r\x{85}\p{Z}]*') THEN 'empty'
        ELSE 'malformed'
    END AS status,
    meta.revision, CASE WHEN status = 'ok' THEN coalesce(len(innings), 0) END AS innings_count, len(balls) AS delivery_count
FROM match_files f JOIN file_listing l USING (file_path) LEFT JOIN readable_files r USING (file_path)
