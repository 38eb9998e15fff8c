-- The landed files that hold exactly one JSON object.
SELECT *, regexp_replace(string_split(file_path, '/')[-1], '\.[^.]*$', '') AS match_id
FROM match_files
WHERE json_type(CASE WHEN json_valid(content) THEN content END) = 'OBJECT'
