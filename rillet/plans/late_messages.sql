-- Messages older than an earlier message of their partition by more than a minute.
SELECT "partition", "offset", "timestamp", CAST(floor(epoch_us(running_max - "timestamp") / 1000000) AS BIGINT) AS lateness_seconds
FROM (
    SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS running_max
    FROM topic_messages
) WHERE running_max - "timestamp" > INTERVAL 60 SECOND
