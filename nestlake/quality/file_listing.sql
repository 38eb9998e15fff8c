-- The parts of each file's path, and its size.
SELECT file_path, coalesce(array_to_string(parts[:-2], '/'), '') AS folder,
    regexp_replace(parts[-1], '\.[^.]*$', '') AS match_id, regexp_extract(parts[-1], '\.([^.]*)$', 1) AS extension,
    coalesce(strlen(content), 0) AS size_bytes
FROM (SELECT *, string_split(file_path, '/') AS parts FROM match_files)
