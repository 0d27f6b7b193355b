"""Straightforward DuckDB reference queries that the tests compare against the output of the corpus jobs."""

_WORDS = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"

EXACT_COPY_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (PARTITION BY content ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY content)"""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_COPY_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(text=_LOWERED)} AS words FROM documents),
members AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))])
        AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN members USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS n FROM members l JOIN members r USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes l ON l.doc_id = a JOIN sizes r ON r.doc_id = b
    WHERE 100 * shared.n >= 85 * (l.n + r.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept, count(*) AS group_size
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n"""

BASE_QUALITY_COUNTS = rf"""
WITH split AS (
    SELECT row_number() OVER () AS number, doc_id, {_WORDS.format(text="coalesce(text, '')")} AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT number, unnest(range(1, len(words) - 1)) AS place,
        unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS three
    FROM split),
recurring AS (SELECT number, place FROM windows QUALIFY count(*) OVER (PARTITION BY number, three) > 1),
covered AS (SELECT number, count(DISTINCT place + step) AS n FROM recurring, range(3) steps(step) GROUP BY number)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    len(words) < 50 OR 100 * coalesce(n, 0) > 50 * len(words) AS base_failed
FROM split LEFT JOIN covered USING (number)"""
