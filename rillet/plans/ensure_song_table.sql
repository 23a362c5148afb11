-- An existing song table is returned unchanged.
SELECT * FROM song_table
