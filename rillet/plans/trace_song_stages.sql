-- Where every song key is found, and the furthest stage it reached.
WITH m AS (SELECT CAST(decode(value) AS JSON) AS v FROM topic_messages),
seen AS (
    SELECT item.track.id AS key, 'pages' AS place, NULL AS body
    FROM (SELECT unnest(items) AS item FROM playlist_pages WHERE status = 200)
    UNION ALL
    SELECT regexp_extract(json_extract_string(v, '$[' || i || '].uri'), '[^:]*$'), 'topic', NULL
    FROM m, range(0, CAST(json_array_length(v) AS BIGINT)) AS t(i)
    UNION ALL
    SELECT replace(regexp_extract(path, '[^/]*$'), '.json', ''), 'store', body FROM landed_objects
    UNION ALL
    SELECT regexp_extract(uri, '[^:]*$'), 'table', NULL FROM song_table
), keys AS (
    SELECT key, bool_or(place = 'pages') AS in_pages, bool_or(place = 'topic') AS in_topic,
           bool_or(place = 'store') AS in_store, bool_or(place = 'table') AS in_table,
           coalesce(bool_or(body <> ''), false) AS filled,
           coalesce(bool_or(json_extract_string(nullif(body, ''), '$.name') IS NOT NULL), false) AS named
    FROM seen WHERE key <> '' GROUP BY key
)
SELECT key, in_pages, in_topic, in_store, in_table,
       CASE WHEN in_table THEN 'loaded' WHEN in_store AND NOT filled THEN 'unreadable'
            WHEN in_store AND NOT named THEN 'unnamed' WHEN in_store THEN 'landed'
            WHEN in_topic THEN 'sent' ELSE 'listed' END AS status
FROM keys
