-- The final score of each innings in the feed.
-- uses: current_messages
SELECT match_id, innings_no,
    coalesce(sum(coalesce(runs_batter, 0)::BIGINT + coalesce(runs_extras, 0)) FILTER (stands), 0)::BIGINT AS runs,
    count(*) FILTER (stands AND wicket_kind <> 'retired hurt') AS wickets,
    count(*) FILTER (stands AND coalesce(extra_kind, '') NOT IN ('wides', 'noballs')) AS legal_balls,
    max(bowled_at) FILTER (stands) AS last_bowled_at
FROM (SELECT *, voided IS NOT TRUE AS stands FROM current_messages)
GROUP BY ALL
