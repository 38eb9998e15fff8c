-- The latest season of the delivery table, by team and stage.
-- uses: silver_deliveries
SELECT season, team, event_stage, count(DISTINCT match_id) AS matches, count(*) AS deliveries,
    coalesce(sum(runs_total), 0)::BIGINT AS runs,
    sum(extras_byes + extras_legbyes + extras_noballs + extras_penalty + extras_wides)::BIGINT AS extras
FROM silver_deliveries
WHERE season = (SELECT max(season) FROM silver_deliveries)
GROUP BY ALL
