WITH held AS (
    SELECT DISTINCT playlist_id, i.track.id AS id
    FROM (SELECT playlist_id, unnest(items) AS i FROM playlist_pages WHERE status = 200) WHERE i.track.id <> ''
), sizes AS (
    SELECT id, count(*) AS playlists FROM held GROUP BY id HAVING count(*) >= 10
), frequent AS (
    SELECT * FROM held JOIN sizes USING (id)
), pairs AS (
    SELECT a.id AS track_a, b.id AS track_b, a.playlists AS playlists_a, b.playlists AS playlists_b, count(*) AS together
    FROM frequent a JOIN frequent b ON a.playlist_id = b.playlist_id AND a.id < b.id
    GROUP BY ALL HAVING count(*) >= 10
)
SELECT *, together * (SELECT count(DISTINCT playlist_id) FROM held) / (playlists_a * playlists_b) AS lift FROM pairs
