-- The two smallest umpires and teams over all files of each match.
-- uses: flat_info
SELECT Match_id, umpires[1] AS umpire_1, umpires[2] AS umpire_2, teams[1] AS Team_A, teams[2] AS Team_B
FROM (
    SELECT Match_id,
        list_sort(list_distinct(list(info_officials_umpires))) AS umpires,
        list_sort(list_distinct(list(info_teams))) AS teams
    FROM flat_info
    GROUP BY ALL
)
