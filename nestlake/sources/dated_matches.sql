-- The archive, with each match's valid days of play, season, and sorted sets of teams and umpires.
SELECT *, list_min(days) AS match_date, year(list_min(days))::INT AS season
FROM (
    SELECT *,
        [try_cast(d AS DATE) FOR d IN info.dates IF regexp_full_match(d, '\d{4}-\d\d-\d\d') AND d >= '0001'] AS days,
        list_sort(list_distinct(info.teams)) AS teams,
        list_sort(list_distinct(info.officials.umpires)) AS umpires,
        coalesce(info.event.stage, 'League') AS event_stage
    FROM match_docs
)
