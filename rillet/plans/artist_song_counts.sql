-- Per artist id of available tracks: names, distinct songs and playlists, credits.
WITH distinct_ok AS (
    SELECT playlist_id, page_no, fetched_at, status, items
    FROM (SELECT DISTINCT * FROM playlist_pages)
    WHERE status = 200 AND items IS NOT NULL
), items AS (
    SELECT playlist_id, page_no, fetched_at, CAST(i - 1 AS INTEGER) AS item_pos, items[i] AS item
    FROM distinct_ok, range(1, len(items) + 1) AS t(i)
), credits AS (
    SELECT playlist_id, item.track.id AS track_id, a.id AS artist_id, a.name AS name
    FROM items, unnest(item.track.artists) AS u(a)
    WHERE item.track.id IS NOT NULL AND item.track.id <> '' AND a.id IS NOT NULL
)
SELECT artist_id, list_sort(list_distinct(list(name))) AS names, count(DISTINCT track_id) AS songs,
       count(DISTINCT playlist_id) AS playlists, count(*) AS credits
FROM credits GROUP BY artist_id
