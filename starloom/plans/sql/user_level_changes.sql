WITH e AS (
  SELECT * FROM {distinct_events} AS d WHERE regexp_matches(userId, '\S') AND level IS NOT NULL
), o AS (
  SELECT TRY_CAST(userId AS BIGINT) AS user_id, ts, level,
         lag(level) OVER (PARTITION BY TRY_CAST(userId AS BIGINT)
                          ORDER BY ts, sessionId, itemInSession, level) AS prev
  FROM e
)
SELECT user_id, make_timestamp(ts * 1000) AS changed_at, prev AS from_level, level AS to_level
FROM o
WHERE prev IS NOT NULL AND prev <> level
