-- The whole song table after one load at 2024-06-01 00:00:00.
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
), matched AS (
    SELECT t.*, s.name AS s_name, s.artists AS s_artists, s.album AS s_album, s.album_id AS s_album_id,
           s.duration_ms AS s_duration_ms, s.external_url AS s_external_url, s.artist_ids AS s_artist_ids,
           s.release_date AS s_release_date, s.track_number AS s_track_number, s.disc_number AS s_disc_number,
           s.explicit AS s_explicit, s.popularity AS s_popularity, (coalesce(t.name <> s.name, false) OR coalesce(t.artists <> s.artists, false) OR coalesce(t.album <> s.album, false) OR coalesce(t.album_id <> s.album_id, false) OR coalesce(t.duration_ms <> s.duration_ms, false) OR coalesce(t.external_url <> s.external_url, false) OR coalesce(t.artist_ids <> s.artist_ids, false) OR coalesce(t.release_date <> s.release_date, false) OR coalesce(t.track_number <> s.track_number, false) OR coalesce(t.disc_number <> s.disc_number, false) OR coalesce(t.explicit <> s.explicit, false) OR coalesce(t.popularity <> s.popularity, false)) AS changed
    FROM song_table t LEFT JOIN staged s ON t.uri = s.uri
)
SELECT CASE WHEN changed THEN s_name ELSE name END AS name,
       CASE WHEN changed THEN s_artists ELSE artists END AS artists,
       CASE WHEN changed THEN s_album ELSE album END AS album,
       CASE WHEN changed THEN s_album_id ELSE album_id END AS album_id,
       CASE WHEN changed THEN s_duration_ms ELSE duration_ms END AS duration_ms,
       CASE WHEN changed THEN s_external_url ELSE external_url END AS external_url,
       CASE WHEN changed THEN s_artist_ids ELSE artist_ids END AS artist_ids,
       CASE WHEN changed THEN s_release_date ELSE release_date END AS release_date,
       CASE WHEN changed THEN s_track_number ELSE track_number END AS track_number,
       CASE WHEN changed THEN s_disc_number ELSE disc_number END AS disc_number,
       CASE WHEN changed THEN s_explicit ELSE explicit END AS explicit,
       CASE WHEN changed THEN s_popularity ELSE popularity END AS popularity,
       uri,
       CASE WHEN changed THEN TIMESTAMP '2024-06-01 00:00:00' ELSE updated_at END AS updated_at
FROM matched
UNION ALL
SELECT s.*, TIMESTAMP '2024-06-01 00:00:00'
FROM staged s
WHERE s.uri IS NULL OR s.uri NOT IN (SELECT uri FROM song_table WHERE uri IS NOT NULL)
