-- One row per item of each distinct successful reply.
WITH distinct_ok AS (
    SELECT playlist_id, page_no, fetched_at, status, items
    FROM (SELECT DISTINCT * FROM playlist_pages)
    WHERE status = 200 AND items IS NOT NULL
), items AS (
    SELECT playlist_id, page_no, fetched_at, CAST(i - 1 AS INTEGER) AS item_pos, items[i] AS item
    FROM distinct_ok, range(1, len(items) + 1) AS t(i)
)
SELECT playlist_id, page_no, fetched_at, item_pos, item.added_at AS added_at,
       item.track.id AS track_id, item.track.uri AS track_uri
FROM items
