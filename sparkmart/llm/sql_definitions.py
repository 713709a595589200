"""DuckDB reference implementations of the corpus queries that can be expressed in SQL.

They are written for clarity rather than scale. The tests validate the Spark jobs against them.
"""

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER copies AS kept,
       text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, source, string_split(text, chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (
        SELECT row_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM numbered
    )
), boilerplate AS (
    SELECT content, true AS is_removed
    FROM (SELECT DISTINCT content, source FROM lines WHERE content <> '')
    GROUP BY content
    HAVING count(*) >= 4
), cleaned AS (
    SELECT row_id,
           coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (is_removed IS NULL), '')
               AS text,
           count(is_removed) AS removed_lines
    FROM lines LEFT JOIN boilerplate USING (content)
    GROUP BY row_id
)
SELECT doc_id, source, text, coalesce(removed_lines, 0) AS removed_lines
FROM numbered LEFT JOIN cleaned USING (row_id)
"""
