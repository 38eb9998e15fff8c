-- One row per over entry, with running figures.
-- uses: doc_innings, doc_overs, doc_deliveries
SELECT match_id, innings_no, over_pos, "over", runs, wickets,
    (sum(runs) OVER so_far)::BIGINT AS score, (sum(wickets) OVER so_far)::BIGINT AS wickets_down,
    sum(runs) OVER (so_far ROWS 4 PRECEDING)::BIGINT AS runs_last_5,
    CASE WHEN target.runs IS NOT NULL THEN greatest(target.runs - score, 0) END AS runs_needed
FROM (
    SELECT match_id, innings_no, over_pos, o."over",
        coalesce(sum(total), 0)::BIGINT AS runs, coalesce(sum(lost), 0)::BIGINT AS wickets
    FROM doc_overs o LEFT JOIN doc_deliveries USING (match_id, innings_no, over_pos)
    GROUP BY ALL
)
JOIN doc_innings USING (match_id, innings_no)
WINDOW so_far AS (PARTITION BY match_id, innings_no ORDER BY over_pos)
