-- Per group and partition: committed position, log end and unread messages.
WITH c AS (
    SELECT group_id, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS committed
    FROM consumer_offsets WHERE topic = 'songs-feed' GROUP BY 1, 2
), g AS (SELECT DISTINCT group_id FROM consumer_offsets WHERE topic = 'songs-feed'),
p AS (SELECT "partition", max("offset") + 1 AS end_offset FROM topic_messages GROUP BY 1)
SELECT g.group_id, p."partition", c.committed, p.end_offset,
       (SELECT count(*) FROM topic_messages m WHERE m."partition" = p."partition"
        AND (c.committed IS NULL OR m."offset" >= c.committed)) AS pending
FROM g CROSS JOIN p LEFT JOIN c ON c.group_id = g.group_id AND c."partition" = p."partition"
