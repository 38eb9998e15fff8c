-- Career batting figures per match type.
-- uses: batter_innings, doc_innings, dated_matches
SELECT match_type, batter, min(season) AS first_season, max(season) AS last_season, count(DISTINCT match_id) AS matches,
    count(*) AS innings, count(*) FILTER (NOT is_out) AS not_outs, sum(score)::BIGINT AS runs, max(score) AS high_score,
    sum(score) / nullif(count(*) FILTER (is_out), 0) AS average, count(*) FILTER (score >= 100) AS hundreds,
    count(*) FILTER (score BETWEEN 50 AND 99) AS fifties, count(*) FILTER (is_out AND score = 0) AS ducks
FROM (
    SELECT match_id, season, coalesce(info.match_type, 'unknown') AS match_type, batter, runs AS score,
        has_entry IS TRUE AND kind IS DISTINCT FROM 'retired hurt' AS is_out
    FROM batter_innings JOIN doc_innings USING (match_id, innings_no) JOIN dated_matches USING (match_id)
    WHERE super_over IS NOT TRUE
)
GROUP BY ALL
