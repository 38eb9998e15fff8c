-- One row per wicket entry, with the score after its delivery.
-- uses: doc_wickets, doc_deliveries
SELECT match_id, innings_no, wicket_no, "over", ball_no, w.kind, w.player_out, d.bowler,
    coalesce([f.name FOR f IN w.fielders IF f.name IS NOT NULL], []) AS fielders, score
FROM doc_wickets
JOIN (
    SELECT match_id, innings_no, delivery_no,
        sum(total) OVER (PARTITION BY match_id, innings_no ORDER BY delivery_no)::BIGINT AS score
    FROM doc_deliveries
) USING (match_id, innings_no, delivery_no)
