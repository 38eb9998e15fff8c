-- One row per file, team and listed player.
-- uses: readable_files
SELECT file_path, match_id, team, position, player, people[player] AS person_id
FROM (
    SELECT *, l.key AS team, generate_subscripts(l.value, 1)::INT AS position, unnest(l.value) AS player
    FROM (SELECT file_path, match_id, info.registry.people, unnest(map_entries(info.players)) AS l FROM readable_files)
)
WHERE player IS NOT NULL
