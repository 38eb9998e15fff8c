-- The rows of the bowling lists, with their figures as numbers.
-- uses: list_rows
SELECT page_id, row_no, try_cast(regexp_extract(url, 'class=(\d+)', 1) AS INT) AS format_id, fetched_at,
    trim(Player, ' ') AS player, Nationality AS nationality, cell['Span'] AS span,
    try_cast(regexp_extract(cell['Mat'], '^\d+$') AS BIGINT) AS matches,
    try_cast(regexp_extract(cell['Inns'], '^\d+$') AS BIGINT) AS innings,
    try_cast(regexp_extract(cell['Balls'], '^\d+$') AS BIGINT) AS balls,
    try_cast(regexp_extract(cell['Runs'], '^\d+$') AS BIGINT) AS runs_conceded,
    try_cast(regexp_extract(cell['Wkts'], '^\d+$') AS BIGINT) AS wickets,
    try_cast(regexp_extract(cell['5'], '^\d+$') AS BIGINT) AS five_wickets,
    try_cast(regexp_extract(cell['BBI'], '^(\d+)/\d+$', 1) AS BIGINT) AS best_wickets,
    try_cast(regexp_extract(cell['BBI'], '^\d+/(\d+)$', 1) AS BIGINT) AS best_runs,
    try_cast(regexp_extract(cell['Ave'], '^[+-]?[\d.]+$') AS DOUBLE) AS average,
    try_cast(regexp_extract(cell['Econ'], '^[+-]?[\d.]+$') AS DOUBLE) AS economy
FROM list_rows
WHERE url LIKE '%type=bowling'
