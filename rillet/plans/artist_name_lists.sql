-- Artist names and ids of every available track as parallel lists.
WITH distinct_ok AS (
    SELECT playlist_id, page_no, fetched_at, status, items
    FROM (SELECT DISTINCT * FROM playlist_pages)
    WHERE status = 200 AND items IS NOT NULL
), items AS (
    SELECT playlist_id, page_no, fetched_at, CAST(i - 1 AS INTEGER) AS item_pos, items[i] AS item
    FROM distinct_ok, range(1, len(items) + 1) AS t(i)
)
SELECT playlist_id, page_no, item_pos,
       list_transform(item.track.artists, lambda a: a.name) AS names,
       list_transform(item.track.artists, lambda a: a.id) AS ids
FROM items
WHERE item.track.id IS NOT NULL AND item.track.id <> ''
