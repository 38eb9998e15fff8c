-- Matches grouped by their whole innings value.
-- uses: doc_deliveries
SELECT match_id, min(match_id) OVER same AS kept_match_id, count(*) OVER same AS copies, match_id = kept_match_id AS is_kept
FROM (SELECT *, CASE WHEN match_id NOT IN (SELECT match_id FROM doc_deliveries) THEN match_id END AS alone FROM match_docs)
WINDOW same AS (PARTITION BY innings, alone)
