-- Every alignment of a document and an item is tried, without seeds: 11 of 13 words must be equal.
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT 'item', item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT side, id, row_number() OVER () AS row_no,
           regexp_extract_all(
               regexp_replace(replace(lower(text), 'ß', 'ss'), '([\x{3040}-\x{9FFF}])', ' \1 ', 'g'),
               '[\p{L}\p{M}\p{N}\x{3040}-\x{9FFF}]+') AS words
    FROM texts
), placed AS (
    SELECT side, id, row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
    FROM split
), equal AS (
    SELECT doc.id AS doc_id, doc.row_no AS doc_row, item.id AS item_id, item.row_no AS item_row,
           item.n_words AS item_words, item.place, doc.place - item.place AS shift
    FROM placed AS doc JOIN placed AS item USING (word)
    WHERE doc.side = 'document' AND item.side = 'item' AND item.n_words >= 6
    QUALIFY count(*) OVER (PARTITION BY doc_row, item_row, shift) >= least(item_words, 11)
), enough AS (
    SELECT *, list(place) OVER (
        PARTITION BY doc_row, item_row, shift ORDER BY place RANGE BETWEEN CURRENT ROW AND 12 FOLLOWING) AS places
    FROM equal
    QUALIFY len(places) >= least(item_words, 11)
)
SELECT doc_id, item_id, item_words::INTEGER AS item_words, count(DISTINCT found)::INTEGER AS matched_words,
       min(found + shift)::INTEGER AS first_word, max(found + shift)::INTEGER AS last_word
FROM (SELECT *, unnest(places) AS found FROM enough)
GROUP BY doc_id, item_row, item_id, item_words
