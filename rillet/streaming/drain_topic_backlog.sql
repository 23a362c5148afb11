-- Per partition: messages read from the songs-lander group's commits and the offset to commit.
WITH c AS (
    SELECT "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS start
    FROM consumer_offsets WHERE group_id = 'songs-lander' AND topic = 'songs-feed' GROUP BY 1
), parts AS (SELECT DISTINCT "partition" FROM topic_messages),
rd AS (
    SELECT m."partition", count(*) AS messages_read, min(m."offset") AS first_offset, max(m."offset") AS last_offset
    FROM topic_messages m LEFT JOIN c USING ("partition")
    WHERE c.start IS NULL OR m."offset" >= c.start GROUP BY 1
)
SELECT p."partition", coalesce(rd.messages_read, 0) AS messages_read, rd.first_offset, rd.last_offset,
       coalesce(rd.last_offset + 1, c.start) AS next_offset
FROM parts p LEFT JOIN rd USING ("partition") LEFT JOIN c USING ("partition")
