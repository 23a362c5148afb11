-- Uris with several staged or several target rows.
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
), s AS (SELECT uri, count(*) AS n FROM staged WHERE uri IS NOT NULL GROUP BY uri),
t AS (SELECT uri, count(*) AS n FROM song_table WHERE uri IS NOT NULL GROUP BY uri)
SELECT coalesce(s.uri, t.uri) AS uri, coalesce(s.n, 0) AS staged_rows, coalesce(t.n, 0) AS target_rows,
       coalesce(t.n, 0) >= 1 AND coalesce(s.n, 0) >= 2 AS fails
FROM s FULL OUTER JOIN t ON s.uri = t.uri
WHERE coalesce(s.n, 0) > 1 OR coalesce(t.n, 0) > 1
