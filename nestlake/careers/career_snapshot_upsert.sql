-- The newest row of each format, player and nationality.
-- uses: list_rows
SELECT format_id, player, nationality, cell['Span'] AS span,
    try_cast(regexp_extract(cell['Mat'], '^\d+$') AS BIGINT) AS matches,
    try_cast(regexp_extract(cell['Runs'], '^\d+$') AS BIGINT) AS runs,
    try_cast(regexp_extract(replace(cell['HS'], '*', ''), '^\d+$') AS BIGINT) AS high_score,
    min(fetched_at) OVER career AS first_seen, fetched_at AS last_seen
FROM (
    SELECT try_cast(regexp_extract(url, 'class=(\d+)', 1) AS INT) AS format_id, trim(Player, ' ') AS player,
        Nationality AS nationality, cell, fetched_at, page_id, row_no
    FROM list_rows
    WHERE url LIKE '%type=batting'
)
WHERE format_id IS NOT NULL AND player IS NOT NULL
WINDOW career AS (PARTITION BY format_id, player, nationality)
QUALIFY row_number() OVER (career ORDER BY fetched_at DESC, page_id DESC, row_no) = 1
