-- One row per song: the latest stamp wins, then the larger values in column order.
SELECT name, artists, album, album_id, duration_ms, external_url, artist_ids, release_date, track_number,
       disc_number, explicit, popularity, uri, updated_at
FROM song_table
QUALIFY row_number() OVER (
    PARTITION BY uri, CASE WHEN uri IS NULL THEN row(name, artists, album, album_id, duration_ms, external_url,
        artist_ids, release_date, track_number, disc_number, explicit, popularity) END
    ORDER BY updated_at DESC NULLS LAST, name DESC NULLS LAST, artists DESC NULLS LAST, album DESC NULLS LAST,
        album_id DESC NULLS LAST, duration_ms DESC NULLS LAST, external_url DESC NULLS LAST,
        artist_ids DESC NULLS LAST, release_date DESC NULLS LAST, track_number DESC NULLS LAST,
        disc_number DESC NULLS LAST, explicit DESC NULLS LAST, popularity DESC NULLS LAST) = 1
