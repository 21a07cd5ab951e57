WITH k AS (
  SELECT * FROM {stage_events} AS s WHERE page = 'NextSong' AND userId IS NOT NULL
), ranked AS (
  SELECT *,
         dense_rank() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS r_first,
         dense_rank() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS r_last
  FROM k
)
SELECT userId AS user_id,
       min(firstName) FILTER (WHERE r_first = 1) AS first_name,
       min(lastName) FILTER (WHERE r_first = 1) AS last_name,
       min(gender) FILTER (WHERE r_first = 1) AS gender,
       min(level) FILTER (WHERE r_last = 1) AS level
FROM ranked
GROUP BY userId
