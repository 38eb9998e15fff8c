-- One row per substitution.
-- uses: doc_deliveries
SELECT match_id, innings_no, delivery_no, replacement_no, "over", ball_no, r."in" AS player_in, r."out" AS player_out, r.reason
FROM (
    SELECT *, generate_subscripts(d.replacements.role, 1)::INT AS replacement_no, unnest(d.replacements.role) AS r
    FROM doc_deliveries
)
