WITH w AS (
  SELECT DISTINCT TRY_CAST(userId AS BIGINT) AS user_id,
         CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
  FROM listen_log
  WHERE page = 'NextSong' AND regexp_matches(userId, '\S') AND ts IS NOT NULL
), c AS (
  SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id
)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS weeks_later, count(*) AS listeners
FROM w JOIN c ON w.user_id = c.user_id
GROUP BY 1, 2
