-- Each player's unbroken runs of club appearances.
-- uses: doc_lineups, dated_matches
WITH appearances AS (
    SELECT DISTINCT player, team, match_id, match_date
    FROM doc_lineups JOIN dated_matches USING (match_id)
    WHERE info.team_type = 'club' AND match_date IS NOT NULL AND team IS NOT NULL
), moves AS (
    SELECT *, team IS DISTINCT FROM lag(team) OVER (PARTITION BY player ORDER BY match_date, match_id, team) AS moved
    FROM appearances
)
SELECT player, spell_no, team, min(match_date) AS first_date, max(match_date) AS last_date, count(*) AS matches,
    lead(team) OVER (PARTITION BY player ORDER BY spell_no) AS next_team
FROM (SELECT *, sum(moved::INT) OVER (PARTITION BY player ORDER BY match_date, match_id, team)::INT AS spell_no FROM moves)
GROUP BY player, spell_no, team
