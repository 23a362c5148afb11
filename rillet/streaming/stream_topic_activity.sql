-- Messages, records and distinct songs per ten minutes of producer time.
WITH m AS (
    SELECT time_bucket(INTERVAL 10 MINUTES, "timestamp") AS window_start, CAST(decode(value) AS JSON) AS v
    FROM topic_messages
), r AS (
    SELECT window_start, regexp_extract(json_extract_string(v, '$[' || i || '].uri'), '[^:]*$') AS key
    FROM m, range(0, CAST(json_array_length(v) AS BIGINT)) AS t(i)
), songs AS (SELECT window_start, count(DISTINCT nullif(key, '')) AS songs FROM r GROUP BY 1)
SELECT window_start, count(*) AS messages, CAST(sum(json_array_length(v)) AS BIGINT) AS records,
       coalesce(any_value(songs), 0) AS songs
FROM m LEFT JOIN songs USING (window_start) GROUP BY window_start
