SELECT TRY_CAST(userId AS BIGINT) AS user_id, sessionId AS session_id,
       make_timestamp(min(ts) * 1000) AS started_at, make_timestamp(max(ts) * 1000) AS ended_at,
       count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL THEN row(song, artist) END)
         AS distinct_songs
FROM {distinct_events} AS d
WHERE regexp_matches(userId, '\S')
GROUP BY 1, 2
