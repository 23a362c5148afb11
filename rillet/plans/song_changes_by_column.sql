-- Per data column: matched pairs that differ, strictly and null-safely.
WITH objs AS (
    SELECT path, CAST(body AS JSON) AS rec FROM landed_objects WHERE body <> ''
), typed AS (
    SELECT path,
           json_extract_string(rec, '$.name') AS name,
           CASE WHEN json_type(rec, '$.artists') = 'ARRAY' THEN json_extract_string(rec, '$.artists[*]') END AS artists,
           json_extract_string(rec, '$.album') AS album,
           json_extract_string(rec, '$.album_id') AS album_id,
           CAST(round(CAST(json_extract_string(rec, '$.duration_ms') AS DECIMAL(38,10)), 0) AS BIGINT) AS duration_ms,
           json_extract_string(rec, '$.external_url') AS external_url,
           CASE WHEN json_type(rec, '$.artist_ids') = 'ARRAY' THEN json_extract_string(rec, '$.artist_ids[*]') END AS artist_ids,
           json_extract_string(rec, '$.release_date') AS release_date,
           CAST(round(CAST(json_extract_string(rec, '$.track_number') AS DECIMAL(38,10)), 0) AS BIGINT) AS track_number,
           CAST(round(CAST(json_extract_string(rec, '$.disc_number') AS DECIMAL(38,10)), 0) AS BIGINT) AS disc_number,
           CASE WHEN json_extract_string(rec, '$.explicit') IS NULL THEN NULL
                WHEN lower(json_extract_string(rec, '$.explicit')) = 'true' THEN true
                WHEN lower(json_extract_string(rec, '$.explicit')) = 'false' THEN false
                ELSE error('invalid explicit: ' || json_extract_string(rec, '$.explicit')) END AS explicit,
           CAST(round(CAST(json_extract_string(rec, '$.popularity') AS DECIMAL(38,10)), 0) AS BIGINT) AS popularity,
           json_extract_string(rec, '$.uri') AS uri,
           json_extract(rec, '$.name') IS NOT NULL AND json_type(rec, '$.name') <> 'NULL' AS has_name
    FROM objs
), grp AS (
    SELECT name, album, album_id, duration_ms, external_url, release_date, track_number, disc_number, explicit,
           popularity, uri, count(*) AS members,
           coalesce(list_sort(list(struct_pack(a := artists, i := artist_ids)) FILTER (WHERE artists IS NOT NULL)), []) AS pairs
    FROM typed
    WHERE has_name
    GROUP BY name, album, album_id, duration_ms, external_url, release_date, track_number, disc_number, explicit,
             popularity, uri
), staged AS (
    SELECT name,
           array_to_string(list_transform(pairs, lambda x: CAST(to_json(x.a) AS VARCHAR)), ', ') AS artists,
           album, album_id, duration_ms, external_url,
           array_to_string(list_transform(pairs, lambda x: CAST(to_json(x.i) AS VARCHAR)), ', ') AS artist_ids,
           CASE WHEN release_date IS NULL THEN NULL
                ELSE CAST(strptime(CASE WHEN length(release_date) = 7 THEN release_date || '-01'
                                        WHEN length(release_date) = 4 THEN release_date || '-01-01'
                                        ELSE release_date END, '%Y-%m-%d') AS DATE) END AS release_date,
           track_number, disc_number, explicit, popularity, uri
    FROM grp
), pairs AS (SELECT t.*, s.name AS s_name, s.artists AS s_artists, s.album AS s_album,
    s.album_id AS s_album_id, s.duration_ms AS s_duration_ms, s.external_url AS s_external_url,
    s.artist_ids AS s_artist_ids, s.release_date AS s_release_date, s.track_number AS s_track_number,
    s.disc_number AS s_disc_number, s.explicit AS s_explicit, s.popularity AS s_popularity
    FROM song_table t JOIN staged s ON t.uri = s.uri)
SELECT 'name' AS column_name, count(*) FILTER (WHERE name <> s_name) AS differ, count(*) FILTER (WHERE name IS DISTINCT FROM s_name) AS differ_null_safe FROM pairs
UNION ALL
SELECT 'artists' AS column_name, count(*) FILTER (WHERE artists <> s_artists) AS differ, count(*) FILTER (WHERE artists IS DISTINCT FROM s_artists) AS differ_null_safe FROM pairs
UNION ALL
SELECT 'album' AS column_name, count(*) FILTER (WHERE album <> s_album) AS differ, count(*) FILTER (WHERE album IS DISTINCT FROM s_album) AS differ_null_safe FROM pairs
UNION ALL
SELECT 'album_id' AS column_name, count(*) FILTER (WHERE album_id <> s_album_id) AS differ, count(*) FILTER (WHERE album_id IS DISTINCT FROM s_album_id) AS differ_null_safe FROM pairs
UNION ALL
SELECT 'duration_ms' AS column_name, count(*) FILTER (WHERE duration_ms <> s_duration_ms) AS differ, count(*) FILTER (WHERE duration_ms IS DISTINCT FROM s_duration_ms) AS differ_null_safe FROM pairs
UNION ALL
SELECT 'external_url' AS column_name, count(*) FILTER (WHERE external_url <> s_external_url) AS differ, count(*) FILTER (WHERE external_url IS DISTINCT FROM s_external_url) AS differ_null_safe FROM pairs
UNION ALL
SELECT 'artist_ids' AS column_name, count(*) FILTER (WHERE artist_ids <> s_artist_ids) AS differ, count(*) FILTER (WHERE artist_ids IS DISTINCT FROM s_artist_ids) AS differ_null_safe FROM pairs
UNION ALL
SELECT 'release_date' AS column_name, count(*) FILTER (WHERE release_date <> s_release_date) AS differ, count(*) FILTER (WHERE release_date IS DISTINCT FROM s_release_date) AS differ_null_safe FROM pairs
UNION ALL
SELECT 'track_number' AS column_name, count(*) FILTER (WHERE track_number <> s_track_number) AS differ, count(*) FILTER (WHERE track_number IS DISTINCT FROM s_track_number) AS differ_null_safe FROM pairs
UNION ALL
SELECT 'disc_number' AS column_name, count(*) FILTER (WHERE disc_number <> s_disc_number) AS differ, count(*) FILTER (WHERE disc_number IS DISTINCT FROM s_disc_number) AS differ_null_safe FROM pairs
UNION ALL
SELECT 'explicit' AS column_name, count(*) FILTER (WHERE explicit <> s_explicit) AS differ, count(*) FILTER (WHERE explicit IS DISTINCT FROM s_explicit) AS differ_null_safe FROM pairs
UNION ALL
SELECT 'popularity' AS column_name, count(*) FILTER (WHERE popularity <> s_popularity) AS differ, count(*) FILTER (WHERE popularity IS DISTINCT FROM s_popularity) AS differ_null_safe FROM pairs
