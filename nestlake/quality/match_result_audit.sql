-- The result that the two regular innings of each limited match give, beside the stated one.
-- uses: innings_totals, doc_innings
WITH chases AS (
    SELECT match_id, list(team ORDER BY innings_no) AS sides, last(wickets ORDER BY innings_no) AS lost,
        coalesce(last(target.runs ORDER BY innings_no) - 1, first(runs ORDER BY innings_no))
            - last(runs ORDER BY innings_no) AS behind
    FROM innings_totals JOIN (SELECT match_id, innings_no, target, super_over FROM doc_innings) USING (match_id, innings_no)
    WHERE super_over IS NOT TRUE
    GROUP BY match_id
    HAVING count(*) = 2
)
SELECT match_id, info.outcome.winner AS stated_winner, info.outcome."by".runs AS stated_by_runs,
    info.outcome."by".wickets AS stated_by_wickets,
    CASE sign(behind) WHEN 1 THEN sides[1] WHEN -1 THEN sides[2] END AS winner,
    CASE WHEN behind > 0 THEN behind END AS by_runs, CASE WHEN behind < 0 THEN 10 - lost END AS by_wickets,
    CASE
        WHEN winner IS DISTINCT FROM stated_winner THEN 'other_winner'
        WHEN by_runs IS DISTINCT FROM stated_by_runs OR by_wickets IS DISTINCT FROM stated_by_wickets THEN 'other_margin'
        ELSE 'agrees'
    END AS verdict
FROM chases JOIN match_docs USING (match_id)
WHERE info.overs IS NOT NULL AND info.outcome.result IS DISTINCT FROM 'no result'
