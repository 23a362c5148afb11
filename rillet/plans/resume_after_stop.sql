-- Messages the songs-lander group has not read on songs-feed.
WITH c AS (
    SELECT "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS start
    FROM consumer_offsets WHERE group_id = 'songs-lander' AND topic = 'songs-feed' GROUP BY 1
)
SELECT m."partition", m."offset", m."timestamp"
FROM topic_messages m LEFT JOIN c USING ("partition")
WHERE c.start IS NULL OR m."offset" >= c.start
