-- Items added after their page was fetched.
WITH distinct_ok AS (
    SELECT playlist_id, page_no, fetched_at, status, items
    FROM (SELECT DISTINCT * FROM playlist_pages)
    WHERE status = 200 AND items IS NOT NULL
), items AS (
    SELECT playlist_id, page_no, fetched_at, CAST(i - 1 AS INTEGER) AS item_pos, items[i] AS item
    FROM distinct_ok, range(1, len(items) + 1) AS t(i)
)
SELECT playlist_id, page_no, item_pos, item.track.id AS track_id, item.added_at AS added_at, fetched_at,
       CAST(floor(epoch_us(item.added_at - fetched_at) / 1000000) AS BIGINT) AS ahead_seconds
FROM items WHERE item.added_at > fetched_at
