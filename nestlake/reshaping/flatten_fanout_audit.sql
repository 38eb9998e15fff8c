-- The rows and runs of each match once its innings really are flattened.
-- uses: doc_deliveries
WITH flat AS (
    SELECT match_id, count(*) AS innings_rows, coalesce(sum(d.runs.total), 0)::BIGINT AS innings_runs
    FROM (SELECT *, unnest(coalesce(nullif(powerplays, []), [NULL]))
    FROM (SELECT *, unnest(coalesce(nullif(d.replacements.role, []), [NULL]))
    FROM (SELECT *, unnest(coalesce(nullif(w.fielders, []), [NULL]))
    FROM (SELECT *, unnest(coalesce(nullif(d.wickets, []), [NULL])) AS w
    FROM (SELECT * EXCLUDE (o), unnest(coalesce(nullif(o.deliveries, []), [NULL])) AS d
    FROM (SELECT match_id, i.powerplays, unnest(coalesce(nullif(i.overs, []), [NULL])) AS o
    FROM (SELECT match_id, unnest(coalesce(nullif(innings, []), [NULL])) AS i
    FROM match_docs)))))))
    GROUP BY match_id
), actual AS (
    SELECT match_id, count(total) AS deliveries, coalesce(sum(total), 0)::BIGINT AS true_runs,
        greatest(len(info.dates), 1) * greatest(len(info.teams), 1) * greatest(len(info.player_of_match), 1)
            * greatest(len(info.officials.umpires), 1) * greatest(len(info.officials.reserve_umpires), 1) AS info_rows
    FROM match_docs LEFT JOIN doc_deliveries USING (match_id)
    GROUP BY ALL
)
SELECT match_id, info_rows, innings_rows, info_rows * innings_rows AS flat_rows, deliveries, true_runs,
    info_rows * innings_runs AS flat_runs
FROM actual JOIN flat USING (match_id)
