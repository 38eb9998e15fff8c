-- What a sound catalog shows after each step of the drill.
SELECT step_no, step, succeeded, database_exists, column_count IS NOT NULL AS table_exists,
    CASE WHEN table_exists THEN (SELECT count(*) FROM ball_rows) END AS row_count, column_count
FROM (VALUES
    (1, 'create_database', true, true, NULL),
    (2, 'create_database', true, true, NULL),
    (3, 'write_table', true, true, 22),
    (4, 'overwrite_table', true, true, 3),
    (5, 'drop_database', false, true, 3),
    (6, 'drop_table', true, true, NULL),
    (7, 'drop_database', true, false, NULL)
) steps (step_no, step, succeeded, database_exists, column_count)
