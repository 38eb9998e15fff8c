-- One row per line-up of the archive and distinct player in it.
SELECT DISTINCT *
FROM (
    SELECT match_id, lineup_no, l.team, unnest(l.names) AS player
    FROM (SELECT match_id, generate_subscripts(info.players, 1) AS lineup_no, unnest(info.players) AS l FROM match_docs)
)
WHERE player IS NOT NULL
