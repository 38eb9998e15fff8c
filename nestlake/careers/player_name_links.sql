-- Every listed name tried against every registered one. DuckDB's levenshtein counts bytes, so it only
-- narrows the search; an edit of one character is then checked place by place.
-- uses: career_batting_clean, doc_people
WITH players AS (
    SELECT DISTINCT trim(Player, ' ') AS player, lower(trim(Player, ' ')) AS a FROM career_batting_clean WHERE a <> ''
), people AS (
    SELECT DISTINCT person_id, name, lower(trim(name, ' ')) AS b FROM doc_people
), closest AS (
    SELECT player, person_id, name, (a <> b)::INT AS distance
    FROM (FROM players JOIN people ON abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4)
    WHERE list_bool_or([
        left(a, i) = left(b, i) AND right(a, greatest(length(a), length(b)) - i - 1) = right(b, greatest(length(a), length(b)) - i - 1)
        FOR i IN range(greatest(length(a), length(b)))
    ])
    QUALIFY distance = min(distance) OVER (PARTITION BY player)
)
SELECT player, min(person_id) AS person_id, first(name ORDER BY person_id, name) AS registry_name, min(distance) AS distance,
    count(DISTINCT person_id) AS candidates
FROM players LEFT JOIN closest USING (player)
GROUP BY player
