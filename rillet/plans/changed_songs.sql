-- Song table rows paired with staged rows of equal uri and the change verdicts.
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
)
SELECT t.uri, t.updated_at AS target_updated_at, s.popularity AS staged_popularity,
       (coalesce(t.name <> s.name, false) OR coalesce(t.artists <> s.artists, false) OR coalesce(t.album <> s.album, false) OR coalesce(t.album_id <> s.album_id, false) OR coalesce(t.duration_ms <> s.duration_ms, false) OR coalesce(t.external_url <> s.external_url, false) OR coalesce(t.artist_ids <> s.artist_ids, false) OR coalesce(t.release_date <> s.release_date, false) OR coalesce(t.track_number <> s.track_number, false) OR coalesce(t.disc_number <> s.disc_number, false) OR coalesce(t.explicit <> s.explicit, false) OR coalesce(t.popularity <> s.popularity, false)) AS changed, (t.name IS DISTINCT FROM s.name OR t.artists IS DISTINCT FROM s.artists OR t.album IS DISTINCT FROM s.album OR t.album_id IS DISTINCT FROM s.album_id OR t.duration_ms IS DISTINCT FROM s.duration_ms OR t.external_url IS DISTINCT FROM s.external_url OR t.artist_ids IS DISTINCT FROM s.artist_ids OR t.release_date IS DISTINCT FROM s.release_date OR t.track_number IS DISTINCT FROM s.track_number OR t.disc_number IS DISTINCT FROM s.disc_number OR t.explicit IS DISTINCT FROM s.explicit OR t.popularity IS DISTINCT FROM s.popularity) AS changed_null_safe
FROM song_table t JOIN staged s ON t.uri = s.uri
