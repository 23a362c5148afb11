WITH items AS (
    SELECT playlist_id, unnest(items) AS i
    FROM (SELECT DISTINCT * FROM playlist_pages WHERE status = 200)
), available AS (
    SELECT playlist_id, i.added_at AS added_at, i.track.uri AS uri, i.track.popularity AS now
    FROM items WHERE i.track.id <> ''
), rated AS (
    SELECT playlist_id, now, (
        SELECT v.popularity FROM song_versions v
        WHERE v.uri = a.uri AND v.valid_from <= a.added_at
        ORDER BY v.valid_from DESC, v.popularity DESC NULLS LAST LIMIT 1) AS popularity
    FROM available a
)
SELECT playlist_id, count(*) AS items,
       count(*) FILTER (now IS NOT NULL AND popularity IS NOT NULL) AS compared,
       avg(popularity) FILTER (now IS NOT NULL) AS popularity_then,
       avg(now) FILTER (popularity IS NOT NULL) AS popularity_now,
       count(*) FILTER (now > popularity) AS risen
FROM rated GROUP BY playlist_id
