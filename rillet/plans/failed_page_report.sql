-- Distinct failed replies and whether a later success for the same page exists.
WITH failed AS (
    SELECT DISTINCT playlist_id, url, page_no, status, fetched_at FROM playlist_pages WHERE status <> 200
)
SELECT f.playlist_id, f.page_no, f.status, f.fetched_at,
       EXISTS (SELECT 1 FROM playlist_pages p WHERE p.playlist_id = f.playlist_id AND p.url = f.url
               AND p.status = 200 AND p.fetched_at > f.fetched_at) AS recovered
FROM failed f
