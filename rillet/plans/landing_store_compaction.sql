-- The first stored object of every key, objects without a body last, and the number of its other objects.
WITH k AS (SELECT replace(regexp_extract(path, '[^/]*$'), '.json', '') AS key, * FROM landed_objects)
SELECT key, path, body, size, last_modified, count(*) OVER (PARTITION BY key) - 1 AS folded
FROM k
QUALIFY row_number() OVER (PARTITION BY key ORDER BY coalesce(body = '', false), last_modified NULLS FIRST,
                           path NULLS FIRST, body NULLS FIRST, size NULLS FIRST) = 1
