-- One row per innings of the archive.
SELECT match_id, innings_no, i.team, i.overs, i.powerplays, i.target, i.super_over, i.miscounted_overs
FROM (SELECT match_id, generate_subscripts(innings, 1)::INT AS innings_no, unnest(innings) AS i FROM match_docs)
