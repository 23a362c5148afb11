-- Every non-empty landed object as one JSON record.
SELECT path, body AS record FROM landed_objects WHERE body <> ''
