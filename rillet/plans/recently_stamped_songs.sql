-- Song table rows stamped at or after ten seconds before the latest stamp.
SELECT uri, name, updated_at FROM song_table
WHERE updated_at >= (SELECT max(updated_at) FROM song_table) - INTERVAL 10 SECOND
