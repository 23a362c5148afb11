-- Available tracks flattened into the fourteen song fields.
WITH distinct_ok AS (
    SELECT playlist_id, page_no, fetched_at, status, items
    FROM (SELECT DISTINCT * FROM playlist_pages)
    WHERE status = 200 AND items IS NOT NULL
), items AS (
    SELECT playlist_id, page_no, fetched_at, CAST(i - 1 AS INTEGER) AS item_pos, items[i] AS item
    FROM distinct_ok, range(1, len(items) + 1) AS t(i)
)
SELECT playlist_id, page_no, item_pos, item.track.id AS id, item.track.name AS name,
       list_transform(item.track.artists, lambda a: a.name) AS artists,
       item.track.album.name AS album, item.track.album.id AS album_id, item.track.duration_ms AS duration_ms,
       item.track.external_urls['web'] AS external_url,
       list_transform(item.track.artists, lambda a: a.id) AS artist_ids,
       item.track.album.release_date AS release_date, item.track.track_number AS track_number,
       item.track.disc_number AS disc_number, item.track.explicit AS explicit,
       item.track.popularity AS popularity, item.track.uri AS uri
FROM items
WHERE item.track.id IS NOT NULL AND item.track.id <> ''
