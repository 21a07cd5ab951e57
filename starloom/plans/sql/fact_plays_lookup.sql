WITH sf AS (SELECT * FROM {dim_songs_first} AS x),
af AS (SELECT * FROM {dim_artists_first} AS y),
cand AS (
  SELECT sf.title, af.name, sf.duration, min(sf.song_id) AS song_id
  FROM sf JOIN af ON sf.artist_id = af.artist_id
  WHERE sf.title IS NOT NULL AND af.name IS NOT NULL AND sf.duration IS NOT NULL
  GROUP BY sf.title, af.name, sf.duration
),
cand2 AS (SELECT cand.title, cand.name, cand.duration, cand.song_id, sf.artist_id
          FROM cand JOIN sf ON cand.song_id = sf.song_id),
j AS (
  SELECT p.*, cand2.song_id, cand2.artist_id
  FROM (SELECT * FROM {stage_events} AS s WHERE page = 'NextSong') AS p
  LEFT JOIN cand2 ON p.song = cand2.title AND p.artist = cand2.name AND p.length = cand2.duration
)
SELECT row_number() OVER (ORDER BY ts NULLS FIRST, sessionId NULLS FIRST, itemInSession NULLS FIRST,
                                   userId NULLS FIRST, level NULLS FIRST, song_id NULLS FIRST,
                                   artist_id NULLS FIRST, location NULLS FIRST, userAgent NULLS FIRST)
         AS songplay_id,
       ts AS start_time, userId AS user_id, level, song_id, artist_id, sessionId AS session_id,
       location, userAgent AS user_agent
FROM j
