-- The full-width rows of each page's third table, with a map from heading to cell text.
-- uses: html_table_cells
WITH lines AS (
    SELECT page_id, row_no, list(cell_text ORDER BY cell_no) AS cells FROM html_table_cells WHERE table_no = 2 GROUP BY ALL
)
SELECT page_id, url, fetched_at, line.row_no,
    map_from_entries([(name, line.cells[list_position(head.cells, name)]) FOR name IN list_distinct(head.cells)]) AS cell,
    regexp_replace(cell['Player'], '\(.*?\)', '', 'g') AS Player, regexp_extract(cell['Player'], '\((.*?)\)', 1) AS Nationality
FROM lines line JOIN lines head USING (page_id) JOIN stat_pages USING (page_id)
WHERE head.row_no = 0 AND line.row_no > 0 AND len(line.cells) = len(head.cells)
