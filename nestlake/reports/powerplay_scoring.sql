-- Each powerplay joined to the deliveries in its range.
-- uses: doc_innings, doc_deliveries
SELECT p.match_id, p.innings_no, powerplay_no, span.type AS powerplay_type, count(total) AS deliveries,
    coalesce(sum(total), 0)::BIGINT AS runs, coalesce(sum(lost), 0)::BIGINT AS wickets
FROM (
    SELECT *, try_cast(round(span."from" * 10) AS BIGINT) AS low, try_cast(round(span."to" * 10) AS BIGINT) AS high
    FROM (
        SELECT match_id, innings_no, generate_subscripts(powerplays, 1)::INT AS powerplay_no, unnest(powerplays) AS span
        FROM doc_innings
    )
) p
LEFT JOIN doc_deliveries b ON b.match_id = p.match_id AND b.innings_no = p.innings_no
    AND ("over" > low // 10 OR "over" = low // 10 AND ball_no >= low % 10)
    AND ("over" < high // 10 OR "over" = high // 10 AND ball_no <= high % 10)
GROUP BY ALL
