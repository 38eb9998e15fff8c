-- The deliveries of each innings, grouped by how many earlier ones had a wicket entry.
-- uses: doc_deliveries
SELECT match_id, innings_no, stand_no,
    first(pair[1] ORDER BY delivery_no) AS batter_a, first(pair[2] ORDER BY delivery_no) AS batter_b,
    count(*) AS deliveries, sum(total)::BIGINT AS runs, NOT bool_or(breaks) AS unbroken
FROM (
    SELECT *, list_sort(list_distinct([d.batter, d.non_striker])) AS pair, coalesce(len(d.wickets), 0) > 0 AS breaks,
        (1 + sum(breaks::INT) OVER (PARTITION BY match_id, innings_no ORDER BY delivery_no) - breaks::INT)::INT AS stand_no
    FROM doc_deliveries
)
GROUP BY match_id, innings_no, stand_no
