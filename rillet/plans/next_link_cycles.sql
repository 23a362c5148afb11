-- Playlists whose walk returns to an address already visited.
WITH RECURSIVE rep AS (
    SELECT DISTINCT ON (playlist_id, url) playlist_id, url, fetched_at, status, page_no, next,
           coalesce(len(items), 0) AS n_items
    FROM playlist_pages
    ORDER BY playlist_id, url, fetched_at DESC, status DESC, page_no DESC, next DESC NULLS LAST,
             len(items) DESC NULLS LAST
), starts AS (
    SELECT playlist_id, min(url) AS url FROM rep WHERE page_no = 0 GROUP BY playlist_id
), walk(playlist_id, url, step, visited) AS (
    SELECT playlist_id, url, 0, [url] FROM starts
    UNION ALL
    SELECT w.playlist_id, r2.url, w.step + 1, list_append(w.visited, r2.url)
    FROM walk w
    JOIN rep r1 ON r1.playlist_id = w.playlist_id AND r1.url = w.url
    JOIN rep r2 ON r2.playlist_id = w.playlist_id AND r2.url = r1.next
    WHERE r1.status = 200 AND NOT list_contains(w.visited, r2.url)
), walked AS (
    SELECT w.playlist_id, w.url, w.step, r.fetched_at, r.status, r.page_no, r.next, r.n_items
    FROM walk w JOIN rep r USING (playlist_id, url)
), ends AS (
    SELECT w.playlist_id, w.url, w.status, w.next, c.n AS replies,
           CASE WHEN w.status <> 200 THEN 'failed'
                WHEN w.next IS NULL THEN 'complete'
                WHEN EXISTS (SELECT 1 FROM rep r WHERE r.playlist_id = w.playlist_id AND r.url = w.next) THEN 'cycle'
                ELSE 'missing' END AS ended
    FROM walked w
    JOIN (SELECT playlist_id, count(*) AS n, max(step) AS last_step FROM walked GROUP BY playlist_id) c
      ON c.playlist_id = w.playlist_id AND c.last_step = w.step
)
SELECT playlist_id, next AS cycle_at, CAST(replies AS INTEGER) AS steps FROM ends WHERE ended = 'cycle'
