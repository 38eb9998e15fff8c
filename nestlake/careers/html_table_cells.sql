-- The cells of pages whose tables are not nested, have all their end tags and use few named entities.
WITH page_tables AS (
    SELECT page_id, generate_subscripts(found, 1)::INT - 1 AS table_no, unnest(found) AS markup
    FROM (
        SELECT page_id, regexp_extract_all(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<table\b.*?</table>') AS found
        FROM stat_pages
    )
), table_rows AS (
    SELECT page_id, table_no, generate_subscripts(found, 1)::INT - 1 AS row_no, unnest(found) AS markup
    FROM (SELECT *, regexp_extract_all(markup, '(?is)<tr\b.*?</tr>') AS found FROM page_tables)
), row_cells AS (
    SELECT page_id, table_no, row_no, generate_subscripts(found, 1)::INT - 1 AS cell_no, unnest(found) AS markup
    FROM (SELECT *, regexp_extract_all(markup, '(?is)<t[dh]\b.*?</t[dh]>') AS found FROM table_rows)
), cells AS (
    SELECT * EXCLUDE (markup), markup ILIKE '<th%' AS is_header,
        trim(regexp_replace(coalesce(array_to_string([
            CASE
                WHEN piece LIKE '&#%' THEN chr(try_cast(replace(piece[3:-2], 'x', '0x') AS INT))
                ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&nbsp;': ' ', '&eacute;': 'é'}[piece], piece)
            END
            FOR piece IN regexp_extract_all(regexp_replace(markup, '<[^>]*>', '', 'g'), '&#?\w+;|&|[^&]+')
        ], ''), ''), '[\s\p{Z}]+', ' ', 'g')) AS cell_text
    FROM row_cells
)
SELECT page_id, table_no, row_no, cell_no, is_header,
    max(cell_text) FILTER (row_no = 0 AND is_header) OVER (PARTITION BY page_id, table_no, cell_no) AS column_name, cell_text
FROM cells
