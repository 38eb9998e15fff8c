-- Every combination of type, format and page, with its fetches.
WITH links AS (
    SELECT unnest(regexp_extract(
        url,
        '^https://stats\.example/index\.html\?class=([1-9]\d*);size=200;page=([1-9]\d*);template=results;type=([a-z]+)$',
        ['format', 'page', 'stat_type']
    ))
    FROM stat_pages
), grid AS (
    SELECT *, unnest(generate_series(1, (SELECT max(try_cast(page AS INT)) FROM links)))::INT AS page_no
    FROM (
        SELECT stat_type, unnest(generate_series(1, (SELECT max(try_cast(format AS INT)) FROM links)))::INT AS format_id
        FROM (SELECT DISTINCT stat_type FROM links WHERE stat_type <> '')
    )
)
SELECT stat_type, format_id, page_no, link, row_number() OVER (ORDER BY stat_type, format_id, page_no) AS link_no,
    count(url) AS fetches, max(fetched_at) AS last_fetched_at
FROM (
    SELECT *, 'https://stats.example/index.html?class=' || format_id || ';size=200;page=' || page_no
        || ';template=results;type=' || stat_type AS link
    FROM grid
)
LEFT JOIN stat_pages ON url = link
GROUP BY stat_type, format_id, page_no, link
