"""DuckDB SQL reference implementations of selected corpus jobs, with default parameters, for cross-checking results."""

PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents),
places AS (SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3 FROM pieces),
counts AS (
    SELECT lang, phrase, count(*) AS f
    FROM (SELECT lang, unnest([w1, w1 || ' ' || w2, w1 || ' ' || w2 || ' ' || w3]) AS phrase FROM places)
    WHERE phrase IS NOT NULL GROUP BY ALL HAVING f >= 10),
candidates AS (SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words FROM counts WHERE len(words) > 1),
inner_pairs AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a FROM candidates WHERE len(candidates.words) = 3),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates c
    WHERE NOT EXISTS (FROM inner_pairs i WHERE i.lang = c.lang AND i.words = c.words AND 100 * i.a >= 50 * c.a)),
weakest AS (
    SELECT c.lang, c.phrase, a, head.f AS l, tail.f AS r,
           (1000000 * a::HUGEINT * a // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM hashed
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT part, quality, toxic, list_filter([
        IF(len(words) < 50, 'A', NULL),
        IF(100 * len(list_distinct(words)) < 65 * len(words), 'B', NULL),
        IF(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', NULL),
        IF(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
        IF(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)], lambda letter: letter IS NOT NULL) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)),
kinds AS (SELECT *, count(*) AS n FROM judged GROUP BY ALL),
fates AS (
    SELECT *, coalesce(list_min([instr(filter_order, letter) FOR letter IN failed]), 6) AS removed_at,
           list_contains(failed, filter_order[step]) AS fails
    FROM kinds, orders, range(1, 6) steps(step) WHERE length(filter_order) = 5),
steps AS (
    SELECT part, filter_order, step::INT AS step,
           sum(IF(removed_at > step, n, 0))::BIGINT AS kept,
           sum(IF(removed_at = step, n, 0))::BIGINT AS removed,
           sum(IF(fails AND removed_at < step, n, 0))::BIGINT AS redundant,
           sum(IF(fails AND len(failed) = 1, n, 0))::BIGINT AS unique_fails,
           sum(IF(removed_at = step AND quality = 1, n, 0))::BIGINT AS good_lost,
           sum(IF(removed_at = step AND toxic = 1, n, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY part, filter_order, step)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM steps
"""
