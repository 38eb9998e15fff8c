-- Each document's counts, and the quality rules that it breaks.
WITH split AS (
    SELECT doc_id, coalesce(documents.text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM split
), stop_words AS (
    -- The commonest function words of English, German, Spanish and French.
    SELECT unnest([word, upper(word), upper(word[1]) || word[2:]]) AS word
    FROM unnest(regexp_extract_all('
        the be to of and a in that have it for not on with as is was are at by this from
        der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch
        de la que el en y a los se del las un por con no una su para es al lo
        de la le et les des en un du une que est pour qui dans par pas au sur avec ne', '\S+')) AS listed(word)
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM numbered
), triples AS (
    SELECT *, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM placed WINDOW onward AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT *, count(triple) OVER (PARTITION BY row_no, triple) > 1 AS opens_repeat FROM triples
), covered AS (
    SELECT *, bool_or(opens_repeat) OVER (PARTITION BY row_no ORDER BY place ROWS 2 PRECEDING) AS in_repeat FROM repeats
), by_word AS (
    SELECT row_no,
           count(*) FILTER (in_repeat) AS repeated,
           count(*) FILTER (word IN (FROM stop_words)) AS n_stop_words,
           count(*) FILTER (NOT regexp_matches(word, '\p{L}')) AS n_letterless_words
    FROM covered GROUP BY row_no
), counts AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines, n_stop_words, n_letterless_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len([line FOR line IN lines IF regexp_matches(line, '\A[\s\v]*[-*•‣◦][\s\v]')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\r? *\z')]) AS n_ellipsis_lines
    FROM numbered LEFT JOIN by_word USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       concat_ws(',',
           CASE WHEN n_words < 50 THEN 'too_short' END,
           CASE WHEN 100 * n_repeat_words > 50 * n_words THEN 'repetitive' END,
           CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 10 * n_words THEN 'odd_word_length' END,
           CASE WHEN 100 * n_symbols > 10 * n_words THEN 'symbols' END,
           CASE WHEN 100 * n_stop_words < 3 * n_words THEN 'few_stop_words' END,
           CASE WHEN 100 * n_letterless_words > 25 * n_words THEN 'few_letters' END,
           CASE WHEN 100 * n_capitals > 30 * word_chars THEN 'shouting' END,
           CASE WHEN 100 * n_dup_lines > 40 * n_lines THEN 'repeated_lines' END,
           CASE WHEN 100 * n_bullet_lines > 90 * n_lines THEN 'bullet_list' END,
           CASE WHEN 100 * n_ellipsis_lines > 30 * n_lines THEN 'teasers' END) AS failed_rules,
       failed_rules = '' AS kept
FROM counts
