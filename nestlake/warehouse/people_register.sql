-- One row per person id.
-- uses: doc_people
SELECT person_id, first(name ORDER BY match_date DESC NULLS LAST, name) AS current_name,
    list_sort(list(DISTINCT name)) AS names, count(DISTINCT match_id) AS matches,
    min(match_date) AS first_date, max(match_date) AS last_date, bool_or(holders > 1) AS has_namesake
FROM (SELECT *, count(DISTINCT person_id) OVER (PARTITION BY name) AS holders FROM doc_people)
GROUP BY person_id
