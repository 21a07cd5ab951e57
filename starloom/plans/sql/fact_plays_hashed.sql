SELECT md5(CAST(s.sessionId AS VARCHAR)
           || strftime(date_trunc('second', s.start_time), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       date_trunc('second', s.start_time) AS start_time, s.userId AS user_id, s.level,
       c.song_id, c.artist_id, s.sessionId AS session_id, s.location, s.userAgent AS user_agent
FROM {stage_events} AS s
LEFT JOIN song_catalog AS c
  ON s.song = c.title AND s.artist = c.artist_name
 AND trunc(s.length) = CASE WHEN isnan(c.duration) THEN NULL ELSE trunc(c.duration) END
WHERE s.page = 'NextSong'
