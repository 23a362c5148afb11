-- Topic records per defect kind.
WITH m AS (
    SELECT "partition", "offset", CAST(decode(value) AS JSON) AS v FROM topic_messages
), r AS (
    SELECT "partition", "offset", CAST(i AS INTEGER) AS pos, json_extract(v, '$[' || i || ']') AS rec
    FROM m, range(0, CAST(json_array_length(v) AS BIGINT)) AS t(i)
), k AS (
    SELECT "partition", "offset", pos, rec, json_extract_string(rec, '$.uri') AS uri,
           regexp_extract(coalesce(json_extract_string(rec, '$.uri'), ''), '[^:]*$') AS key
    FROM r
), f AS (
    SELECT json_extract(rec, '$.uri') IS NULL AS uri_absent,
           json_type(rec, '$.uri') = 'NULL' AS uri_null,
           json_extract(rec, '$.uri') IS NOT NULL AND json_type(rec, '$.uri') <> 'NULL' AND key = '' AS key_empty,
           json_extract(rec, '$.uri') IS NOT NULL AND json_type(rec, '$.uri') <> 'NULL' AND NOT contains(uri, ':') AS uri_no_colon,
           json_extract(rec, '$.name') IS NULL AS name_absent,
           json_type(rec, '$.name') = 'NULL' AS name_null,
           coalesce(json_type(rec, '$.duration_ms') = 'VARCHAR' OR json_type(rec, '$.track_number') = 'VARCHAR'
                    OR json_type(rec, '$.disc_number') = 'VARCHAR' OR json_type(rec, '$.popularity') = 'VARCHAR', false) AS number_as_text,
           coalesce((json_type(rec, '$.duration_ms') = 'DOUBLE' AND CAST(json_extract_string(rec, '$.duration_ms') AS DOUBLE) <> floor(CAST(json_extract_string(rec, '$.duration_ms') AS DOUBLE)))
                 OR (json_type(rec, '$.track_number') = 'DOUBLE' AND CAST(json_extract_string(rec, '$.track_number') AS DOUBLE) <> floor(CAST(json_extract_string(rec, '$.track_number') AS DOUBLE)))
                 OR (json_type(rec, '$.disc_number') = 'DOUBLE' AND CAST(json_extract_string(rec, '$.disc_number') AS DOUBLE) <> floor(CAST(json_extract_string(rec, '$.disc_number') AS DOUBLE)))
                 OR (json_type(rec, '$.popularity') = 'DOUBLE' AND CAST(json_extract_string(rec, '$.popularity') AS DOUBLE) <> floor(CAST(json_extract_string(rec, '$.popularity') AS DOUBLE))), false) AS number_fraction,
           len(list_filter(json_keys(rec), lambda x: x NOT IN ('id', 'name', 'artists', 'album', 'album_id', 'duration_ms', 'external_url', 'artist_ids', 'release_date', 'track_number', 'disc_number', 'explicit', 'popularity', 'uri'))) > 0 AS extra_fields
    FROM k
)
UNPIVOT (SELECT count(*) FILTER (WHERE uri_absent) AS uri_absent, count(*) FILTER (WHERE uri_null) AS uri_null,
                count(*) FILTER (WHERE key_empty) AS key_empty, count(*) FILTER (WHERE uri_no_colon) AS uri_no_colon,
                count(*) FILTER (WHERE name_absent) AS name_absent, count(*) FILTER (WHERE name_null) AS name_null,
                count(*) FILTER (WHERE number_as_text) AS number_as_text,
                count(*) FILTER (WHERE number_fraction) AS number_fraction,
                count(*) FILTER (WHERE extra_fields) AS extra_fields FROM f)
ON COLUMNS(*) INTO NAME defect VALUE records
