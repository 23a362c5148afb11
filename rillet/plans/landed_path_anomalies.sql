-- Landed objects off the canonical layout, empty or sharing a key.
WITH o AS (
    SELECT path, body, replace(regexp_extract(path, '[^/]*$'), '.json', '') AS key FROM landed_objects
), c AS (SELECT key, count(*) AS n FROM o GROUP BY key)
SELECT * FROM (
    SELECT o.path, o.key,
           CASE WHEN contains(o.path, '//') THEN 'doubled_slash'
                WHEN ends_with(o.path, '.json.json') THEN 'double_extension'
                WHEN o.body = '' THEN 'empty_body'
                WHEN c.n > 1 THEN 'shared_key'
                WHEN o.path <> 'landing/songs/' || o.key || '.json' THEN 'other' END AS issue,
           c.n AS objects_with_key
    FROM o JOIN c USING (key)
) WHERE issue IS NOT NULL
