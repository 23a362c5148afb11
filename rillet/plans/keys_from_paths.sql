-- Every landed object with the key its name carries.
SELECT path, replace(regexp_extract(path, '[^/]*$'), '.json', '') AS key FROM landed_objects
