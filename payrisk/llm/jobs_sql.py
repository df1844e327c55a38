"""DuckDB reference queries for the jobs in :mod:`payrisk.llm.jobs` whose output can be expressed in SQL."""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(normal) AS text_sha256
FROM (SELECT doc_id,
             translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normal
      FROM documents)
WINDOW same AS (PARTITION BY normal)"""

# The columns of the quality report that do not depend on the fitted n-gram ratios.
TEXT_METRICS_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT n, place, list(word) OVER (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed),
covered AS (
    SELECT n, unnest(range(place, place + 5)) AS place
    FROM (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY n, five) > 1))
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN (SELECT n, count(DISTINCT place) AS repeated FROM covered GROUP BY n) USING (n)"""
