-- One row per ground and toss decision.
-- uses: doc_deliveries
SELECT trim(split_part(info.venue, ',', 1), ' ') AS ground, info.toss.decision AS toss_decision, count(*) AS matches,
    count(info.outcome.winner) AS decided, count(*) FILTER (info.outcome.winner = info.toss.winner) AS toss_winner_won,
    toss_winner_won / nullif(decided, 0) AS win_share, avg(opening) AS mean_first_innings
FROM match_docs
LEFT JOIN (SELECT match_id, sum(total) AS opening FROM doc_deliveries WHERE innings_no = 1 GROUP BY ALL) USING (match_id)
WHERE info.venue IS NOT NULL AND info.toss.winner IS NOT NULL AND info.toss.decision IS NOT NULL
GROUP BY ground, toss_decision
