SELECT artist_id, count(*) AS records, count(DISTINCT song_id) AS songs,
       min(CASE WHEN year <> 0 THEN year END) AS first_year,
       max(CASE WHEN year <> 0 THEN year END) AS last_year
FROM song_catalog
WHERE artist_id IS NOT NULL
GROUP BY artist_id
