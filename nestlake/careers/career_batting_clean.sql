-- The cleaned rows of the batting lists.
-- uses: list_rows
SELECT Player, Nationality, cell['Span'] AS Span, cell['Runs'] AS Runs, cell['Mat'] AS Mat, cell['Inns'] AS Inns,
    cell['NO'] AS "NO", try_cast(regexp_extract(replace(cell['HS'], '*', ''), '^\d+$') AS BIGINT) AS HS,
    cell['Ave'] AS Ave, cell['100'] AS "100", cell['50'] AS "50", cell['0'] AS "0"
FROM list_rows
WHERE url LIKE '%type=batting'
