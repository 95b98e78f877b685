WITH payloads AS (
  SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
         if(strlen(html) >= 1000, max(page_id) OVER (PARTITION BY html), page_id) AS stored_with
  FROM (SELECT DISTINCT page_id, url, coalesce(html, '') AS html FROM pages)
)
SELECT page_id, payload_bytes, payload_digest,
       if(stored_with IS DISTINCT FROM page_id, 'revisit', 'response') AS record_type,
       if(stored_with IS DISTINCT FROM page_id, stored_with, NULL) AS refers_to
FROM payloads
