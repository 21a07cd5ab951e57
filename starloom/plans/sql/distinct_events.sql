SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
       method, page, registration, sessionId, song, status, ts, userAgent, userId
FROM listen_log
