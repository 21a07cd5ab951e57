SELECT artist, auth, firstName, gender, itemInSession, lastName,
       CASE WHEN isnan(length) THEN NULL ELSE length END AS length,
       level, location, method, page,
       CASE WHEN isnan(registration) THEN NULL ELSE registration END AS registration,
       CAST(sessionId AS BIGINT) AS sessionId, song, status, ts,
       make_timestamp(ts * 1000) AS start_time, userAgent,
       TRY_CAST(CASE WHEN regexp_matches(userId, '\S') THEN userId END AS BIGINT) AS userId
FROM listen_log
