SELECT 'songs' AS table_name, count(*) AS "rows" FROM {dim_songs_distinct} AS a
UNION ALL SELECT 'artists', count(*) FROM {dim_artists_distinct} AS b
UNION ALL SELECT 'users', count(*) FROM {dim_users_distinct} AS c
UNION ALL SELECT 'time', count(*) FROM {dim_time_plays} AS d
UNION ALL SELECT 'songplays', count(*) FROM {fact_plays_matched} AS e
