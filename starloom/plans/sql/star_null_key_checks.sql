WITH counts AS (
  SELECT 1 AS pos, 'songplays.songplay_id' AS check_name,
         count(*) FILTER (WHERE songplay_id IS NULL) AS actual FROM {fact_plays_hashed} AS f
  UNION ALL SELECT 2, 'users.user_id', count(*) FILTER (WHERE user_id IS NULL) FROM {dim_users_distinct} AS u
  UNION ALL SELECT 3, 'songs.song_id', count(*) FILTER (WHERE song_id IS NULL) FROM {refresh_songs} AS s
  UNION ALL SELECT 4, 'artists.artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM {refresh_artists} AS a
  UNION ALL SELECT 5, 'time.start_time', count(*) FILTER (WHERE start_time IS NULL) FROM {fact_plays_hashed} AS t
)
SELECT check_name, CAST(0 AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual, actual = 0 AS passed
FROM counts
