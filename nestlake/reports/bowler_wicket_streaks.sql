-- Runs of a bowler's consecutive wicket-taking deliveries.
-- uses: doc_deliveries
SELECT match_id, innings_no, min(delivery_no) AS first_delivery_no, bowler, count(*)::INT AS length, count(*) >= 3 AS hat_trick
FROM (
    SELECT *, d.bowler,
        row_number() OVER (PARTITION BY match_id, innings_no, d.bowler ORDER BY delivery_no)
            - row_number() OVER (PARTITION BY match_id, innings_no, d.bowler, credited > 0 ORDER BY delivery_no) AS island
    FROM doc_deliveries
)
WHERE bowler IS NOT NULL AND credited > 0
GROUP BY match_id, innings_no, bowler, island
HAVING count(*) >= 2
