"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS largest,
        payload_bytes >= 1000 AND page_id IS DISTINCT FROM largest AS revisits
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, largest, NULL) AS refers_to
FROM ranked
"""
