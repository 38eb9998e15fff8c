-- One row per over entry of the archive.
-- uses: doc_innings
SELECT match_id, innings_no, over_pos, o."over", o.deliveries
FROM (SELECT match_id, innings_no, generate_subscripts(overs, 1)::INT AS over_pos, unnest(overs) AS o FROM doc_innings)
