-- The bowling figures of every innings.
-- uses: doc_deliveries
SELECT match_id, innings_no, bowler, sum(balls)::BIGINT AS legal_balls,
    count(*) FILTER (balls >= 6 AND conceded = 0) AS maidens, sum(conceded)::BIGINT AS runs_conceded,
    sum(taken)::BIGINT AS wickets, 6 * sum(conceded) / nullif(sum(balls), 0) AS economy
FROM (
    SELECT match_id, innings_no, over_pos, d.bowler, count(*) FILTER (legal) AS balls, sum(credited) AS taken,
        sum(list_sum([0, d.runs.batter, d.extras.wides, d.extras.noballs])) AS conceded
    FROM doc_deliveries
    WHERE d.bowler IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
