-- Career bowling figures per match type.
-- uses: bowling_scorecard, doc_innings, dated_matches
SELECT coalesce(info.match_type, 'unknown') AS match_type, bowler, min(season) AS first_season, max(season) AS last_season,
    count(DISTINCT match_id) AS matches, count(*) AS innings, sum(b.legal_balls)::BIGINT AS legal_balls,
    sum(b.maidens)::BIGINT AS maidens, sum(b.runs_conceded)::BIGINT AS runs_conceded, sum(b.wickets)::BIGINT AS wickets,
    max(b.wickets) AS best_wickets, first(b.runs_conceded ORDER BY b.wickets DESC, b.runs_conceded) AS best_runs,
    sum(b.runs_conceded) / nullif(sum(b.wickets), 0) AS average,
    6 * sum(b.runs_conceded) / nullif(sum(b.legal_balls), 0) AS economy, count(*) FILTER (b.wickets >= 5) AS five_wickets
FROM bowling_scorecard b JOIN doc_innings USING (match_id, innings_no) JOIN dated_matches USING (match_id)
WHERE super_over IS NOT TRUE
GROUP BY ALL
