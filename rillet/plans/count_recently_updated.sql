-- Song table rows stamped within ten seconds before the latest stamp, or later.
SELECT count(*) AS updated FROM song_table
WHERE updated_at >= (SELECT max(updated_at) FROM song_table) - INTERVAL 10 SECOND
