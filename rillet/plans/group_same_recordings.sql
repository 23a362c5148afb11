WITH RECURSIVE credits AS (
    SELECT DISTINCT uri, duration_ms, unnest(artist_ids) AS artist,
           regexp_replace(regexp_replace(trim(lower(name)), ' +', ' ', 'g'), '( - | \().*', '', 's') AS title
    FROM song_versions
), usable AS (
    SELECT * FROM credits WHERE artist IS NOT NULL AND title <> '' AND duration_ms IS NOT NULL
), links AS (
    SELECT DISTINCT a.uri AS a, b.uri AS b
    FROM usable a JOIN usable b ON a.artist = b.artist AND a.uri <> b.uri AND abs(a.duration_ms - b.duration_ms) <= 2000
     AND abs(length(a.title) - length(b.title)) * 10 <= greatest(length(a.title), length(b.title))
     AND (a.title = b.title OR levenshtein(a.title, b.title) * 10 <= greatest(length(a.title), length(b.title)))
), reached AS (
    SELECT DISTINCT uri, uri AS recording FROM song_versions
    UNION
    SELECT l.b, r.recording FROM reached r JOIN links l ON l.a = r.uri AND r.recording < l.b
), groups AS (
    SELECT uri, min(recording) AS recording FROM reached GROUP BY uri
)
SELECT uri, recording, count(*) OVER (PARTITION BY recording) AS releases FROM groups
