WITH p AS (
  SELECT DISTINCT userId AS user_id, ts, sessionId, itemInSession, firstName AS first_name, lastName AS last_name,
         gender, level, start_time
  FROM {stage_events} AS s
  WHERE page = 'NextSong' AND userId IS NOT NULL
), o AS (
  SELECT *, row_number() OVER w AS n, lag(first_name) OVER w AS f, lag(last_name) OVER w AS l, lag(gender) OVER w AS g,
         lag(level) OVER w AS v
  FROM p
  WINDOW w AS (PARTITION BY user_id ORDER BY ts NULLS FIRST, sessionId NULLS FIRST, itemInSession NULLS FIRST,
               first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST, level NULLS FIRST)
), c AS (
  SELECT * FROM o
  WHERE n = 1 OR first_name IS DISTINCT FROM f OR last_name IS DISTINCT FROM l OR gender IS DISTINCT FROM g
     OR level IS DISTINCT FROM v
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY n) AS INTEGER) AS version, first_name, last_name,
       gender, level, start_time AS valid_from, lead(start_time) OVER (PARTITION BY user_id ORDER BY n) AS valid_to
FROM c
