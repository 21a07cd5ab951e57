WITH landed AS (
  SELECT source_file, CAST(make_timestamp(landed_at * 1000) AS DATE) AS run_date
  FROM log_file_arrivals WHERE landed_at IS NOT NULL
), runs AS (SELECT DISTINCT run_date FROM landed),
e AS (
  SELECT run_date, song, artist, length, level, page, userAgent, firstName, lastName, gender, sessionId,
         make_timestamp(ts * 1000) AS start_time,
         TRY_CAST(CASE WHEN regexp_matches(userId, '\S') THEN userId END AS BIGINT) AS userId
  FROM listen_log JOIN landed USING (source_file)
), appended AS (
  SELECT run_date, 'songs' AS table_name, song_id AS key FROM runs, {dim_songs_distinct} AS s
  UNION ALL SELECT run_date, 'artists', artist_id FROM runs, {dim_artists_distinct} AS a
  UNION ALL SELECT run_date, 'users', CAST(userId AS VARCHAR)
            FROM (SELECT DISTINCT run_date, userId, firstName, lastName, gender, level FROM e WHERE page = 'NextSong')
  UNION ALL SELECT DISTINCT run_date, 'time', CAST(start_time AS VARCHAR) FROM e WHERE start_time IS NOT NULL
  UNION ALL SELECT DISTINCT run_date, 'songplays', CAST(to_json(struct_pack(
              a := start_time, b := userId, c := level, d := song_id, e := artist_id, f := sessionId,
              g := artist_location, h := userAgent)) AS VARCHAR)
            FROM e JOIN song_catalog AS c ON e.song = c.title AND e.artist = c.artist_name AND e.length = c.duration
), first_run AS (SELECT table_name, key, min(run_date) AS run_date FROM appended WHERE key IS NOT NULL GROUP BY ALL)
SELECT r.run_date, t.table_name, count(a.run_date) AS appended, count(DISTINCT a.key) AS keys,
       count(DISTINCT a.key) FILTER (WHERE f.run_date < r.run_date) AS known_keys
FROM runs AS r CROSS JOIN (SELECT unnest(['songs', 'artists', 'users', 'time', 'songplays']) AS table_name) AS t
LEFT JOIN appended AS a ON a.run_date = r.run_date AND a.table_name = t.table_name
LEFT JOIN first_run AS f ON f.table_name = a.table_name AND f.key = a.key
GROUP BY r.run_date, t.table_name
