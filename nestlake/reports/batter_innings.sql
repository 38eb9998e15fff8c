-- One row per innings and batter at the crease, with their last wicket entry.
-- uses: doc_deliveries, doc_wickets
SELECT * EXCLUDE (arrival), rank() OVER (PARTITION BY match_id, innings_no ORDER BY arrival)::INT AS position
FROM (
    SELECT match_id, innings_no, batter, min(arrival) AS arrival, coalesce(sum(scored), 0)::BIGINT AS runs,
        count(*) FILTER (faced) AS balls, count(*) FILTER (scored = 4) AS fours, count(*) FILTER (scored = 6) AS sixes
    FROM (
        SELECT match_id, innings_no, d.batter, 2 * delivery_no AS arrival, d.runs.batter AS scored,
            coalesce(d.extras.wides, 0) = 0 AS faced
        FROM doc_deliveries
        UNION ALL
        SELECT match_id, innings_no, d.non_striker, 2 * delivery_no + 1, NULL, false FROM doc_deliveries
    )
    WHERE batter IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT match_id, innings_no, w.player_out AS batter, true AS has_entry, last(w.kind ORDER BY wicket_no) AS kind
    FROM doc_wickets
    GROUP BY ALL
) USING (match_id, innings_no, batter)
