-- The hundred tracks in the most playlists.
WITH distinct_ok AS (
    SELECT playlist_id, page_no, fetched_at, status, items
    FROM (SELECT DISTINCT * FROM playlist_pages)
    WHERE status = 200 AND items IS NOT NULL
), items AS (
    SELECT playlist_id, page_no, fetched_at, CAST(i - 1 AS INTEGER) AS item_pos, items[i] AS item
    FROM distinct_ok, range(1, len(items) + 1) AS t(i)
), per AS (
    SELECT item.track.id AS id, count(DISTINCT playlist_id) AS reach, count(*) AS occurrences
    FROM items
    WHERE item.track.id IS NOT NULL AND item.track.id <> ''
    GROUP BY 1
)
SELECT CAST(rank AS INTEGER) AS rank, id, reach, occurrences FROM (
    SELECT row_number() OVER (ORDER BY reach DESC, id) AS rank, * FROM per
) WHERE rank <= 100
