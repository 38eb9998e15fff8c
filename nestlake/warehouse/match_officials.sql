-- One row per match, role and official.
-- uses: dated_matches, doc_people
WITH lists AS (
    SELECT match_id, match_date, 'umpire' AS role, info.officials.umpires AS names FROM dated_matches
    UNION ALL
    SELECT match_id, match_date, 'reserve_umpire', info.officials.reserve_umpires FROM dated_matches
), posts AS (
    SELECT match_id, match_date, role, name, min(place)::INT AS position
    FROM (SELECT *, generate_subscripts(names, 1) AS place, unnest(names) AS name FROM lists)
    WHERE name IS NOT NULL
    GROUP BY ALL
)
SELECT match_id, role, name, position,
    (SELECT min(person_id) FROM doc_people p WHERE p.match_id = a.match_id AND p.name = a.name) AS person_id,
    match_date,
    CASE WHEN match_date IS NOT NULL THEN
        rank() OVER (PARTITION BY role, name ORDER BY match_date NULLS LAST) - 1
    END AS earlier_matches
FROM posts a
