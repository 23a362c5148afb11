-- Keys never landed, with their first arrival and later repeats.
WITH m AS (
    SELECT "partition", "offset", CAST(decode(value) AS JSON) AS v FROM topic_messages
), r AS (
    SELECT "partition", "offset", CAST(i AS INTEGER) AS pos, json_extract(v, '$[' || i || ']') AS rec
    FROM m, range(0, CAST(json_array_length(v) AS BIGINT)) AS t(i)
), k AS (
    SELECT "partition", "offset", pos, rec,
           regexp_extract(coalesce(json_extract_string(rec, '$.uri'), ''), '[^:]*$') AS key
    FROM r
), landed AS (
    SELECT DISTINCT replace(regexp_extract(path, '[^/]*$'), '.json', '') AS key FROM landed_objects
)
SELECT key, min(("partition", "offset", pos))[1] AS "partition", min(("partition", "offset", pos))[2] AS "offset",
       min(("partition", "offset", pos))[3] AS pos, count(*) - 1 AS repeats
FROM k WHERE key <> '' AND key NOT IN (SELECT key FROM landed) GROUP BY key
