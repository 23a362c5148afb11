-- Distinct landed keys.
WITH landed AS (
    SELECT DISTINCT replace(regexp_extract(path, '[^/]*$'), '.json', '') AS key FROM landed_objects
)
SELECT key FROM landed
