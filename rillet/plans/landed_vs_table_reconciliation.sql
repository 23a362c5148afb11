-- Landed uris against song table uris.
WITH l AS (SELECT DISTINCT json_extract_string(CAST(body AS JSON), '$.uri') AS uri FROM landed_objects
           WHERE body <> '' AND json_extract_string(CAST(body AS JSON), '$.uri') IS NOT NULL),
t AS (SELECT DISTINCT uri FROM song_table WHERE uri IS NOT NULL)
SELECT 'landed_only' AS side, count(*) AS uris FROM l WHERE uri NOT IN (SELECT uri FROM t)
UNION ALL SELECT 'table_only', count(*) FROM t WHERE uri NOT IN (SELECT uri FROM l)
UNION ALL SELECT 'both', count(*) FROM l WHERE uri IN (SELECT uri FROM t)
UNION ALL SELECT 'table_null', count(*) FROM song_table WHERE uri IS NULL
