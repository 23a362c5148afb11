-- Tracks whose number of copies in a playlist differs between two nights' page logs.
WITH logs AS (
    SELECT 0 AS night, row_number() OVER () AS reply, playlist_id, url, status, fetched_at,
           list_transform(items, lambda i: i.track.id) AS ids FROM playlist_pages
    UNION ALL
    SELECT 1, row_number() OVER (), playlist_id, url, status, fetched_at,
           list_transform(items, lambda i: i.track.id) FROM playlist_refetches
), latest AS (
    SELECT night, playlist_id, url, max(fetched_at) FILTER (status = 200) AS fetched_at FROM logs GROUP BY ALL
), compared AS (
    SELECT playlist_id FROM latest GROUP BY playlist_id
    HAVING count(DISTINCT night) = 2 AND bool_and(fetched_at IS NOT NULL)
), per_reply AS (
    SELECT night, playlist_id, url, reply, track_id, count(*) AS n
    FROM (SELECT l.night, l.playlist_id, l.url, l.reply, unnest(l.ids) AS track_id
          FROM logs l JOIN latest t USING (night, playlist_id, url, fetched_at)
          WHERE l.status = 200 AND l.playlist_id IN (FROM compared))
    WHERE track_id <> '' GROUP BY ALL
), per_url AS (
    SELECT night, playlist_id, url, track_id, max(n) AS n FROM per_reply GROUP BY ALL
), change AS (
    SELECT playlist_id, track_id, CAST(sum(CASE night WHEN 1 THEN n ELSE -n END) AS BIGINT) AS more
    FROM per_url GROUP BY ALL
)
SELECT playlist_id, track_id, CASE WHEN more > 0 THEN 'added' ELSE 'removed' END AS change, abs(more) AS copies
FROM change WHERE more <> 0
