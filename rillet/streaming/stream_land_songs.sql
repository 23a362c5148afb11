-- Keys landed by streaming the topic from the songs-lander group's last commits.
WITH c AS (
    SELECT "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS start
    FROM consumer_offsets WHERE group_id = 'songs-lander' AND topic = 'songs-feed' GROUP BY 1
), m AS (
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
), pend AS (
    SELECT k.* FROM k LEFT JOIN c USING ("partition") WHERE c.start IS NULL OR k."offset" >= c.start
)
SELECT key, "partition", "offset", pos, CAST(rec AS VARCHAR) AS record FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "partition", "offset", pos) AS rn
    FROM pend WHERE key <> '' AND key NOT IN (SELECT key FROM landed)
) WHERE rn = 1
