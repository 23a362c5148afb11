-- Playlists, tracks and items per market and release decade, per market, and overall.
WITH items AS (
    SELECT playlist_id, unnest(items) AS item FROM (SELECT DISTINCT * FROM playlist_pages) WHERE status = 200
), markets AS (SELECT playlist_id, max(market) AS market FROM playlists GROUP BY playlist_id),
tracks AS (
    SELECT i.playlist_id, m.market, item.track.id AS track_id, item.track.popularity AS popularity,
           CASE WHEN regexp_matches(item.track.album.release_date, '^[0-9]{4}')
                THEN CAST(left(item.track.album.release_date, 4) AS INTEGER) // 10 * 10 END AS decade
    FROM items i LEFT JOIN markets m USING (playlist_id) WHERE item.track.id <> ''
)
SELECT CASE grouping(market, decade) WHEN 0 THEN 'decade' WHEN 1 THEN 'market' ELSE 'all' END AS level,
       market, decade, count(DISTINCT playlist_id) AS playlists, count(DISTINCT track_id) AS tracks,
       count(*) AS items, avg(popularity) AS mean_popularity
FROM tracks GROUP BY GROUPING SETS ((market, decade), (market), ())
