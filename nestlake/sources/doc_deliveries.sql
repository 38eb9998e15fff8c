-- One row per delivery d of the archive, with what it adds to the score.
-- uses: doc_overs
SELECT *,
    row_number() OVER (PARTITION BY match_id, innings_no ORDER BY over_pos, ball_no)::INT AS delivery_no,
    coalesce(d.runs.total, 0) AS total,
    coalesce(d.extras.wides, 0) = 0 AND coalesce(d.extras.noballs, 0) = 0 AS legal,
    coalesce(len([w FOR w IN d.wickets IF w.kind IS DISTINCT FROM 'retired hurt']), 0) AS lost,
    coalesce(len([
        w FOR w IN d.wickets IF w.kind IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')
    ]), 0) AS credited
FROM (
    SELECT * EXCLUDE (deliveries), generate_subscripts(deliveries, 1)::INT AS ball_no, unnest(deliveries) AS d
    FROM doc_overs
)
