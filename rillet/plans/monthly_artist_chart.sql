WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(valid_from)), date_trunc('month', max(valid_from)), INTERVAL 1 MONTH))::DATE AS month
    FROM song_versions
), ranked AS (
    SELECT month, uri, popularity, artist_ids,
           rank() OVER (PARTITION BY month, uri ORDER BY valid_from DESC, popularity DESC NULLS LAST) AS r
    FROM months JOIN song_versions ON valid_from < month + INTERVAL 1 MONTH
), credits AS (
    SELECT DISTINCT month, uri, popularity, unnest(artist_ids) AS artist_id
    FROM ranked WHERE r = 1 AND popularity IS NOT NULL
), scores AS (
    SELECT month, artist_id, sum(popularity)::BIGINT AS score, count(*) AS songs
    FROM credits WHERE artist_id IS NOT NULL GROUP BY ALL HAVING sum(popularity) > 0
), chart AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY score DESC, artist_id) AS place FROM scores
    QUALIFY place <= 50
), runs AS (
    SELECT *, month - to_months(row_number() OVER (PARTITION BY artist_id ORDER BY month)::INT) AS run FROM chart
)
SELECT r.month, r.place, r.artist_id, r.score, r.songs, p.place AS last_place,
       row_number() OVER (PARTITION BY r.artist_id, r.run ORDER BY r.month) AS months_running
FROM runs r LEFT JOIN chart p ON p.artist_id = r.artist_id AND p.month = r.month - INTERVAL 1 MONTH
