-- First arrival of every key missing from the landing store.
WITH m AS (
    SELECT "partition", "offset", CAST(decode(value) AS JSON) AS v FROM topic_messages
), r AS (
    SELECT "partition", "offset", CAST(i AS INTEGER) AS pos, json_extract(v, '$[' || i || ']') AS rec
    FROM m, range(0, CAST(json_array_length(v) AS BIGINT)) AS t(i)
), k AS (
    SELECT "partition", "offset", pos, rec, json_extract_string(rec, '$.uri') AS uri,
           regexp_extract(coalesce(json_extract_string(rec, '$.uri'), ''), '[^:]*$') AS key
    FROM r
), landed AS (
    SELECT DISTINCT replace(regexp_extract(path, '[^/]*$'), '.json', '') AS key FROM landed_objects
)
SELECT key, "partition", "offset", pos FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "partition", "offset", pos) AS rn
    FROM k WHERE key <> '' AND key NOT IN (SELECT key FROM landed)
) WHERE rn = 1
