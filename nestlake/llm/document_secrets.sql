-- The spans of each document's secrets; the entropy of every window is counted afresh.
WITH texts AS MATERIALIZED (
    -- No pattern matches beyond ASCII, not even when it ignores case.
    SELECT doc_id, row_number() OVER () AS row_no, regexp_replace(coalesce(text, ''), '[^\x00-\x7F]', '?', 'g') AS body
    FROM documents
), kinds(precedence, kind, pattern, part, min_length, min_bits, unless) AS (
    VALUES (1, 'assign', '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2, 6, NULL, NULL),
           (2, 'access', 'AKIA[A-Z0-9]+', 0, 20, NULL, NULL),
           (3, 'hex', '[0-9a-f]{24,}', 0, 24, NULL, NULL),
           (4, 'entropy_hex', '[0-9a-fA-F]{24,}', 0, 24, 3.0, NULL),
           (5, 'entropy_base64', '[A-Za-z0-9+/_-]{24,}', 0, 24, 3.9, NULL),
           (6, 'entropy_hex', '[0-9a-fA-F]{20,}', 0, 20, 2.85, '.{24}'),
           (7, 'entropy_base64', '[A-Za-z0-9+/_-]{20,}', 0, 20, 3.65, '.{24}'),
           (8, 'entropy_base32', '[A-Z2-7]{20,}', 0, 20, 3.3, '^[A-F0-9]*$'),
           (9, 'entropy_base32', '[a-z2-7]{20,}', 0, 20, 3.3, '^[a-f0-9]*$'),
           (10, 'entropy_base36', '[A-Z0-9]{20,}', 0, 20, 3.4, '^[A-F0-9]*$|^[A-Z2-7]*$'),
           (11, 'entropy_base36', '[a-z0-9]{20,}', 0, 20, 3.4, '^[a-f0-9]*$|^[a-z2-7]*$')
), listed AS (
    SELECT row_no, kinds.*, regexp_split_to_array(body, pattern) AS gaps,
           regexp_extract_all(body, pattern) AS wholes, regexp_extract_all(body, pattern, part) AS runs
    FROM texts JOIN kinds ON regexp_matches(body, pattern)
), located AS MATERIALIZED (
    SELECT row_no, precedence, kind, min_length, min_bits, unless, whole, run,
           sum(length(gap) + length(whole)) OVER (PARTITION BY row_no, precedence ORDER BY place) AS stop
    FROM (SELECT * EXCLUDE (gaps, wholes, runs), unnest(gaps) AS gap, unnest(wholes) AS whole, unnest(runs) AS run,
                 generate_subscripts(gaps, 1) AS place
          FROM listed)
    QUALIFY length(run) >= min_length AND NOT coalesce(regexp_matches(run, unless), false)
), suspects AS (
    SELECT DISTINCT run, min_length FROM located
    WHERE regexp_matches(run, '[0-9]') AND regexp_matches(run, '[A-Za-z]')
      AND NOT regexp_full_match(run, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}|sha(256|384|512)-.*')
      AND NOT regexp_matches(run, '(?i)example|placeholder|changeme|abcdefgh|01234567')
      AND (regexp_matches(run, '[A-Za-z0-9+]{24}') OR NOT regexp_matches(run, '[a-z]{3}[/_-][a-z]{3,}[/_-][a-z]{3}'))
), peaks AS (
    SELECT run, min_length, max(list_entropy(string_split(substr(run, place, min_length), ''))) AS bits
    FROM (SELECT run, min_length, unnest(range(1, length(run) - min_length + 2)) AS place FROM suspects)
    GROUP BY run, min_length
), found AS (
    SELECT row_no, precedence, kind, min_bits, stop - length(whole) AS start, concat_ws(':', kind, start, stop) AS span
    FROM located LEFT JOIN peaks USING (run, min_length)
    WHERE min_bits IS NULL OR round(bits, 9) >= min_bits
)
SELECT doc_id,
       count(*) FILTER (kind = 'assign') AS n_assign,
       count(*) FILTER (kind = 'access') AS n_access,
       count(*) FILTER (kind = 'hex') AS n_hex,
       sha256(coalesce(string_agg(span, ',' ORDER BY start, precedence) FILTER (min_bits IS NULL), '')) AS base_sha256,
       coalesce(string_agg(span, ',' ORDER BY start, precedence), '') AS spans
FROM texts LEFT JOIN found USING (row_no)
GROUP BY row_no, doc_id
