-- The landing key of every topic record.
WITH m AS (
    SELECT "partition", "offset", CAST(decode(value) AS JSON) AS v FROM topic_messages
), r AS (
    SELECT "partition", "offset", CAST(i AS INTEGER) AS pos, json_extract(v, '$[' || i || ']') AS rec
    FROM m, range(0, CAST(json_array_length(v) AS BIGINT)) AS t(i)
), k AS (
    SELECT "partition", "offset", pos, rec, json_extract_string(rec, '$.uri') AS uri,
           regexp_extract(coalesce(json_extract_string(rec, '$.uri'), ''), '[^:]*$') AS key
    FROM r
)
SELECT "partition", "offset", pos, uri, key FROM k
