-- The song table with stale rows brought up to the newest playlist reply that lists their uri.
WITH items AS (
    SELECT playlist_id, page_no, fetched_at, i, items[i].track AS t
    FROM playlist_pages, range(1, len(items) + 1) AS r(i) WHERE status = 200
), newest AS (
    SELECT t.uri AS uri, t.name AS name, CAST(to_json(list_transform(t.artists, lambda a: a.name)) AS VARCHAR) AS artists,
           t.album.name AS album, t.album.id AS album_id, t.duration_ms AS duration_ms,
           t.external_urls['web'] AS external_url,
           CAST(to_json(list_transform(t.artists, lambda a: a.id)) AS VARCHAR) AS artist_ids,
           CAST(t.album.release_date || CASE length(t.album.release_date) WHEN 4 THEN '-01-01' WHEN 7 THEN '-01'
                ELSE '' END AS DATE) AS release_date,
           t.track_number AS track_number, t.disc_number AS disc_number, t.explicit AS explicit,
           t.popularity AS popularity
    FROM items WHERE t.id <> '' AND t.name IS NOT NULL AND t.uri IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t.uri ORDER BY fetched_at DESC NULLS LAST, playlist_id DESC NULLS LAST,
                               page_no DESC NULLS LAST, i DESC) = 1
), pairs AS (
    SELECT s AS s, n AS n, coalesce(s.name <> n.name, false) OR coalesce(s.artists <> n.artists, false)
        OR coalesce(s.album <> n.album, false) OR coalesce(s.album_id <> n.album_id, false)
        OR coalesce(s.duration_ms <> n.duration_ms, false) OR coalesce(s.external_url <> n.external_url, false)
        OR coalesce(s.artist_ids <> n.artist_ids, false) OR coalesce(s.release_date <> n.release_date, false)
        OR coalesce(s.track_number <> n.track_number, false) OR coalesce(s.disc_number <> n.disc_number, false)
        OR coalesce(s.explicit <> n.explicit, false) OR coalesce(s.popularity <> n.popularity, false) AS stale
    FROM song_table s LEFT JOIN newest n ON s.uri = n.uri
)
SELECT CASE WHEN stale THEN n.name ELSE s.name END AS name,
       CASE WHEN stale THEN n.artists ELSE s.artists END AS artists,
       CASE WHEN stale THEN n.album ELSE s.album END AS album,
       CASE WHEN stale THEN n.album_id ELSE s.album_id END AS album_id,
       CASE WHEN stale THEN n.duration_ms ELSE s.duration_ms END AS duration_ms,
       CASE WHEN stale THEN n.external_url ELSE s.external_url END AS external_url,
       CASE WHEN stale THEN n.artist_ids ELSE s.artist_ids END AS artist_ids,
       CASE WHEN stale THEN n.release_date ELSE s.release_date END AS release_date,
       CASE WHEN stale THEN n.track_number ELSE s.track_number END AS track_number,
       CASE WHEN stale THEN n.disc_number ELSE s.disc_number END AS disc_number,
       CASE WHEN stale THEN n.explicit ELSE s.explicit END AS explicit,
       CASE WHEN stale THEN n.popularity ELSE s.popularity END AS popularity,
       s.uri AS uri, CASE WHEN stale THEN TIMESTAMP '2024-06-01 00:00:00' ELSE s.updated_at END AS updated_at
FROM pairs
