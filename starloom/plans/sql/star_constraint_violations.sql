WITH f AS (SELECT * FROM {fact_plays_hashed} AS x),
u AS (SELECT * FROM {dim_users_distinct} AS y),
s AS (SELECT * FROM {refresh_songs} AS z),
a AS (SELECT * FROM {refresh_artists} AS w),
r AS (
  SELECT 'songplays' AS table_name, 'songplay_id' AS column_name, 'not_null' AS rule,
         count(*) FILTER (WHERE songplay_id IS NULL) AS violations FROM f
  UNION ALL SELECT 'songplays', 'start_time', 'not_null', count(*) FILTER (WHERE start_time IS NULL) FROM f
  UNION ALL SELECT 'songplays', 'user_id', 'not_null', count(*) FILTER (WHERE user_id IS NULL) FROM f
  UNION ALL SELECT 'songplays', 'songplay_id', 'max_length', count(*) FILTER (WHERE strlen(songplay_id) > 32) FROM f
  UNION ALL SELECT 'songplays', 'level', 'max_length', count(*) FILTER (WHERE strlen(level) > 256) FROM f
  UNION ALL SELECT 'songplays', 'song_id', 'max_length', count(*) FILTER (WHERE strlen(song_id) > 256) FROM f
  UNION ALL SELECT 'songplays', 'artist_id', 'max_length', count(*) FILTER (WHERE strlen(artist_id) > 256) FROM f
  UNION ALL SELECT 'songplays', 'location', 'max_length', count(*) FILTER (WHERE strlen(location) > 256) FROM f
  UNION ALL SELECT 'songplays', 'user_agent', 'max_length', count(*) FILTER (WHERE strlen(user_agent) > 256) FROM f
  UNION ALL SELECT 'songplays', 'songplay_id', 'primary_key', coalesce(sum(n), 0)
            FROM (SELECT count(*) AS n FROM f WHERE songplay_id IS NOT NULL GROUP BY songplay_id HAVING count(*) > 1)
  UNION ALL SELECT 'users', 'user_id', 'not_null', count(*) FILTER (WHERE user_id IS NULL) FROM u
  UNION ALL SELECT 'users', 'first_name', 'max_length', count(*) FILTER (WHERE strlen(first_name) > 256) FROM u
  UNION ALL SELECT 'users', 'last_name', 'max_length', count(*) FILTER (WHERE strlen(last_name) > 256) FROM u
  UNION ALL SELECT 'users', 'gender', 'max_length', count(*) FILTER (WHERE strlen(gender) > 256) FROM u
  UNION ALL SELECT 'users', 'level', 'max_length', count(*) FILTER (WHERE strlen(level) > 256) FROM u
  UNION ALL SELECT 'users', 'user_id', 'primary_key', coalesce(sum(n), 0)
            FROM (SELECT count(*) AS n FROM u WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)
  UNION ALL SELECT 'songs', 'song_id', 'not_null', count(*) FILTER (WHERE song_id IS NULL) FROM s
  UNION ALL SELECT 'songs', 'song_id', 'max_length', count(*) FILTER (WHERE strlen(song_id) > 256) FROM s
  UNION ALL SELECT 'songs', 'title', 'max_length', count(*) FILTER (WHERE strlen(title) > 256) FROM s
  UNION ALL SELECT 'songs', 'artist_id', 'max_length', count(*) FILTER (WHERE strlen(artist_id) > 256) FROM s
  UNION ALL SELECT 'songs', 'song_id', 'primary_key', coalesce(sum(n), 0)
            FROM (SELECT count(*) AS n FROM s WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(*) > 1)
  UNION ALL SELECT 'artists', 'artist_id', 'not_null', count(*) FILTER (WHERE artist_id IS NULL) FROM a
  UNION ALL SELECT 'artists', 'artist_id', 'max_length', count(*) FILTER (WHERE strlen(artist_id) > 256) FROM a
  UNION ALL SELECT 'artists', 'name', 'max_length', count(*) FILTER (WHERE strlen(name) > 256) FROM a
  UNION ALL SELECT 'artists', 'location', 'max_length', count(*) FILTER (WHERE strlen(location) > 256) FROM a
  UNION ALL SELECT 'artists', 'artist_id', 'primary_key', coalesce(sum(n), 0)
            FROM (SELECT count(*) AS n FROM a WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING count(*) > 1)
  UNION ALL SELECT 'time', 'start_time', 'not_null', count(*) FILTER (WHERE start_time IS NULL) FROM f
  UNION ALL SELECT 'time', 'start_time', 'primary_key', coalesce(sum(n), 0)
            FROM (SELECT count(*) AS n FROM f WHERE start_time IS NOT NULL GROUP BY start_time HAVING count(*) > 1)
)
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations FROM r
