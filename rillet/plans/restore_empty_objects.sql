WITH keyed AS (
    SELECT path, replace(split_part(path, '/', -1), '.json', '') AS key, body FROM landed_objects
), broken AS (
    SELECT key FROM keyed GROUP BY key HAVING bool_and(coalesce(body = '', false))
), items AS (
    SELECT fetched_at, playlist_id, page_no, unnest(items).track AS t, generate_subscripts(items, 1) AS pos
    FROM playlist_pages WHERE status = 200
), found AS (
    SELECT split_part(t.uri, ':', -1) AS key,
           arg_max(t, (fetched_at, playlist_id, page_no, pos)) AS t
    FROM items WHERE t.id <> '' AND t.uri IS NOT NULL GROUP BY ALL
)
SELECT path, key, CASE WHEN t IS NOT NULL THEN json_object(
    'id', t.id, 'name', t.name, 'artists', [a.name FOR a IN t.artists], 'album', t.album.name, 'album_id', t.album.id,
    'duration_ms', t.duration_ms, 'external_url', t.external_urls['web'], 'artist_ids', [a.id FOR a IN t.artists],
    'release_date', t.album.release_date, 'track_number', t.track_number, 'disc_number', t.disc_number,
    'explicit', t.explicit, 'popularity', t.popularity, 'uri', t.uri)::VARCHAR END AS record
FROM keyed JOIN broken USING (key) LEFT JOIN found USING (key)
