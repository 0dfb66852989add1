"""Reference DuckDB SQL for the corpus query results that the tests can compare exactly."""

EXACT_DUPLICATE_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER best_first = 1 AS kept, text_sha256
FROM texts
WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id NULLS LAST)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), placed AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER by_id > 1 AS is_revisit,
        first_value(page_id) OVER by_id AS first_page
    FROM payloads
    WINDOW by_id AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN first_page END AS refers_to
FROM placed
"""
