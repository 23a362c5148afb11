-- Available songs whose id is not a landed key.
WITH distinct_ok AS (
    SELECT playlist_id, page_no, fetched_at, status, items
    FROM (SELECT DISTINCT * FROM playlist_pages)
    WHERE status = 200 AND items IS NOT NULL
), items AS (
    SELECT playlist_id, page_no, fetched_at, CAST(i - 1 AS INTEGER) AS item_pos, items[i] AS item
    FROM distinct_ok, range(1, len(items) + 1) AS t(i)
), landed AS (
    SELECT DISTINCT replace(regexp_extract(path, '[^/]*$'), '.json', '') AS key FROM landed_objects
)
SELECT playlist_id, page_no, item_pos, item.track.id AS id
FROM items
WHERE item.track.id IS NOT NULL AND item.track.id <> ''
  AND item.track.id NOT IN (SELECT key FROM landed)
