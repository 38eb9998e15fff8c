-- One row per wicket entry w of the archive.
-- uses: doc_deliveries
SELECT *, row_number() OVER (PARTITION BY match_id, innings_no ORDER BY delivery_no, entry_no)::INT AS wicket_no
FROM (SELECT *, generate_subscripts(d.wickets, 1) AS entry_no, unnest(d.wickets) AS w FROM doc_deliveries)
