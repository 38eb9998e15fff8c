-- The batting card of every innings.
-- uses: batter_innings
SELECT match_id, innings_no, batter, position, runs, balls, fours, sixes, 100 * runs / nullif(balls, 0) AS strike_rate,
    CASE WHEN has_entry THEN coalesce(kind, 'unknown') ELSE 'not out' END AS how_out
FROM batter_innings
