-- One row per column of the CSV export.
WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM ball_rows UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, (SELECT count(*) FROM ball_rows) AS row_count,
    ((SELECT count(*) FROM ball_rows) - coalesce(sum(n), 0))::BIGINT AS null_count, count(value) AS distinct_count,
    coalesce(sum(n) FILTER (regexp_full_match(value, '\d+')), 0)::BIGINT AS integer_count,
    max(length(value))::INT AS max_length, first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM (SELECT column_name FROM (DESCRIBE ball_rows)) LEFT JOIN counts USING (column_name)
GROUP BY column_name
