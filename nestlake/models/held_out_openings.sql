-- The score after five overs and the final score of the first innings from 2016 on.
-- uses: over_progression, dated_matches
SELECT match_id, info.overs AS overs_limit, (sum(runs) FILTER (over_pos <= 5))::BIGINT AS runs_after_5,
    (sum(wickets) FILTER (over_pos <= 5))::BIGINT AS wickets_after_5, sum(runs)::BIGINT AS final_runs
FROM over_progression JOIN dated_matches USING (match_id)
WHERE innings_no = 1 AND season >= 2016 AND info.overs IS NOT NULL AND info.outcome.result IS DISTINCT FROM 'no result'
GROUP BY ALL
HAVING count(*) > 5
