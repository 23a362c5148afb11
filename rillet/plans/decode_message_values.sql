-- Per message: records in its value and distinct usable keys among them.
WITH m AS (
    SELECT "partition", "offset", CAST(decode(value) AS JSON) AS v FROM topic_messages
), r AS (
    SELECT "partition", "offset",
           regexp_extract(coalesce(json_extract_string(v, '$[' || i || '].uri'), ''), '[^:]*$') AS key
    FROM m, range(0, CAST(json_array_length(v) AS BIGINT)) AS t(i)
)
SELECT m."partition", m."offset", CAST(json_array_length(m.v) AS INTEGER) AS n_records,
       CAST((SELECT count(DISTINCT key) FROM r WHERE r."partition" = m."partition" AND r."offset" = m."offset"
             AND key <> '') AS INTEGER) AS n_distinct_keys
FROM m
