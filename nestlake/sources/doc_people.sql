-- One row per complete registry entry of the archive.
-- uses: dated_matches
SELECT match_id, match_date, p.name, p.person_id
FROM (SELECT match_id, match_date, unnest(info.registry.people) AS p FROM dated_matches)
WHERE p.name IS NOT NULL AND p.person_id IS NOT NULL
