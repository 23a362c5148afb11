-- Landed records with a name present and not null.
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
)
SELECT path, name FROM typed WHERE has_name
