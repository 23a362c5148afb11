-- Per partition: landing counters over the whole topic.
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
), win AS (
    SELECT "partition", "offset", pos FROM (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY "partition", "offset", pos) AS rn
        FROM k WHERE key <> '' AND key NOT IN (SELECT key FROM landed)
    ) WHERE rn = 1
), msgs AS (SELECT "partition", count(*) AS messages FROM topic_messages GROUP BY 1),
recs AS (SELECT "partition", count(*) AS records, count(*) FILTER (WHERE key = '') AS rejected FROM k GROUP BY 1),
wins AS (SELECT "partition", count(*) AS landed FROM win GROUP BY 1)
SELECT msgs."partition", messages, coalesce(records, 0) AS records, coalesce(rejected, 0) AS rejected,
       coalesce(landed, 0) AS landed, coalesce(records, 0) - coalesce(rejected, 0) - coalesce(landed, 0) AS duplicates
FROM msgs LEFT JOIN recs USING ("partition") LEFT JOIN wins USING ("partition")
