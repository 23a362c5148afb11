-- Per walked playlist: available songs and ten-song batches.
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
), chosen AS (
    SELECT DISTINCT ON (p.playlist_id, p.url) w.playlist_id, w.step, w.page_no, p.items
    FROM walked w JOIN playlist_pages p
      ON p.playlist_id = w.playlist_id AND p.url = w.url AND p.fetched_at = w.fetched_at
     AND p.status = w.status AND p.page_no = w.page_no AND p.next IS NOT DISTINCT FROM w.next
    WHERE w.status = 200 AND p.items IS NOT NULL
    ORDER BY p.playlist_id, p.url, len(p.items) DESC,
             array_to_string(list_transform(p.items, lambda i: coalesce(i.track.id, '')), ',') DESC
), witems AS (
    SELECT playlist_id, step, page_no, CAST(i - 1 AS INTEGER) AS item_pos, items[i] AS item
    FROM chosen, range(1, len(items) + 1) AS t(i)
), songs AS (
    SELECT playlist_id, count(*) AS n FROM witems
    WHERE item.track.id IS NOT NULL AND item.track.id <> '' GROUP BY playlist_id
), pl AS (SELECT DISTINCT playlist_id FROM walked)
SELECT pl.playlist_id, coalesce(s.n, 0) AS songs, CAST(ceil(coalesce(s.n, 0) / 10) AS BIGINT) AS batches
FROM pl LEFT JOIN songs s USING (playlist_id)
