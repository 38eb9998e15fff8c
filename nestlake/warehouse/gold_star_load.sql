-- One row per delivery, with its ground, its two teams and the people behind its names.
-- uses: silver_deliveries, doc_people, people_register
WITH named AS (
    SELECT match_id, name, person_id, current_name
    FROM (SELECT match_id, name, min(person_id) AS person_id FROM doc_people GROUP BY ALL)
    JOIN people_register USING (person_id)
)
SELECT s.match_id, innings_no, delivery_no, season,
    CASE WHEN venue IS NOT NULL THEN trim(split_part(venue, ',', 1), ' ') END AS venue,
    team AS batting_team, CASE team WHEN Team_A THEN Team_B WHEN Team_B THEN Team_A END AS bowling_team,
    bat.person_id AS batter_id, bat.current_name AS batter_name, bowl.person_id AS bowler_id, bowl.current_name AS bowler_name,
    runs_batter, runs_total, wicket_count
FROM silver_deliveries s
LEFT JOIN named bat ON bat.match_id = s.match_id AND bat.name = s.batter
LEFT JOIN named bowl ON bowl.match_id = s.match_id AND bowl.name = s.bowler
