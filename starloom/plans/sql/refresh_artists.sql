SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CASE WHEN isnan(artist_latitude) THEN NULL ELSE trunc(artist_latitude) END AS latitude,
       CASE WHEN isnan(artist_longitude) THEN NULL ELSE trunc(artist_longitude) END AS longitude
FROM song_catalog
