"""DuckDB reference implementations of selected corpus queries. Suitable for small tables only."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
split AS (SELECT doc_id, {_WORDS} AS words FROM lowered),
sets AS (
    SELECT doc_id,
           list_distinct([
               array_to_string(words[i : i + 3], ' ')
               FOR i IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))
           ]) AS shingles
    FROM split
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept, count(*) AS component_size
FROM reached JOIN sets USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
           min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(digest, i // 4 * 5 + 1, 5))::INT >> (15 - i % 4 * 5)) & 31)
           ]
           FOR i IN range(32)
       ], '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM payloads
"""

QUALITY_MEASUREMENTS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest([
        {{'start': i, 'passage': array_to_string(words[i : i + 7], ' ')}}
        FOR i IN generate_series(1, len(words) - 7)
    ], recursive := true)
    FROM split
),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM repeated, range(8) steps(step)
    GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
