"""DuckDB reference implementations of the queries that can be expressed in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
held AS (
    SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS holder FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(holder = page_id, 'response', 'revisit') AS record_type, nullif(holder, page_id) AS refers_to
FROM held
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS number
    FROM documents
),
filled AS (
    SELECT doc_id, number, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM lines WHERE content <> ''
),
windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER onward AS last_line,
           [content, lead(content) OVER onward, lead(content, 2) OVER onward] AS contents
    FROM filled WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
),
later AS (
    SELECT * FROM windows WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM later WHERE later.doc_id = lines.doc_id AND lines.number BETWEEN first_line AND last_line
    ) AS removed
    FROM lines
)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '') END AS text,
       count(*) FILTER (removed) AS n_removed_lines
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
