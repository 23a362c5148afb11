-- Per distinct message value: copies, records and first position.
SELECT count(*) AS copies, CAST(json_array_length(CAST(decode(value) AS JSON)) AS INTEGER) AS n_records,
       min(("partition", "offset"))[1] AS first_partition, min(("partition", "offset"))[2] AS first_offset
FROM topic_messages GROUP BY value
