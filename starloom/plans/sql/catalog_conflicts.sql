SELECT 'song' AS entity, song_id AS id, count(*) AS records,
       count(DISTINCT row(title, artist_id, year, duration)) AS variants
FROM song_catalog WHERE song_id IS NOT NULL
GROUP BY song_id
HAVING count(DISTINCT row(title, artist_id, year, duration)) > 1
UNION ALL
SELECT 'artist' AS entity, artist_id AS id, count(*) AS records,
       count(DISTINCT row(artist_name, artist_location, artist_latitude, artist_longitude)) AS variants
FROM song_catalog WHERE artist_id IS NOT NULL
GROUP BY artist_id
HAVING count(DISTINCT row(artist_name, artist_location, artist_latitude, artist_longitude)) > 1
