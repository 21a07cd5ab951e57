SELECT DISTINCT s.start_time, s.userId AS user_id, s.level, c.song_id, c.artist_id,
       s.sessionId AS session_id, c.artist_location AS location, s.userAgent AS user_agent
FROM {stage_events} AS s
JOIN song_catalog AS c
  ON s.song = c.title AND s.artist = c.artist_name AND s.length = c.duration
WHERE s.page = 'NextSong'
