-- Every pair of matches whose sets of deliveries have a Jaccard similarity of at least 0.8.
-- uses: doc_deliveries
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY match_id) AS size
    FROM (
        SELECT DISTINCT match_id, json_array(innings_no, "over", ball_no, d.batter, d.bowler, d.runs.total)::VARCHAR AS item
        FROM doc_deliveries
    )
)
SELECT a.match_id AS match_a, b.match_id AS match_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM items a JOIN items b ON a.item = b.item AND a.match_id < b.match_id
GROUP BY a.match_id, b.match_id, a.size, b.size
HAVING similarity >= 0.8
