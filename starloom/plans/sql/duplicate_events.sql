SELECT ts, sessionId, itemInSession, userId, page, song,
       count(*) AS copies, count(DISTINCT source_file) AS files
FROM listen_log
GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
         page, registration, sessionId, song, status, ts, userAgent, userId
HAVING count(*) > 1
