WITH f AS (SELECT * FROM {fact_plays_lookup} AS l WHERE artist_id IS NOT NULL)
SELECT f.artist_id, a.name, count(*) AS plays, count(DISTINCT f.user_id) AS listeners
FROM f LEFT JOIN {dim_artists_first} AS a ON f.artist_id = a.artist_id
GROUP BY f.artist_id, a.name
