-- Dismissals by kind per batting team and season.
-- uses: clean_balls
SELECT batting_team, season, count(*) FILTER (kind IN ('caught', 'caught and bowled')) AS caught,
    count(*) FILTER (kind = 'bowled') AS bowled, count(*) FILTER (kind = 'lbw') AS lbw,
    count(*) FILTER (kind = 'run out') AS run_out, count(*) FILTER (kind = 'stumped') AS stumped,
    count(*) FILTER (
        kind NOT IN ('caught', 'caught and bowled', 'bowled', 'lbw', 'run out', 'stumped', 'retired hurt')
    ) AS other,
    count(*) FILTER (kind <> 'retired hurt') AS total
FROM (SELECT batting_team, season, unnest([wicket_type, other_wicket_type]) AS kind FROM clean_balls)
GROUP BY ALL
