SELECT year, artist_id, count(*) AS songs FROM {dim_songs_distinct} AS s GROUP BY 1, 2
