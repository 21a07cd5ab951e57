SELECT DISTINCT song_id, title, artist_id, year,
       CASE WHEN isnan(duration) THEN NULL ELSE trunc(duration) END AS duration
FROM song_catalog
