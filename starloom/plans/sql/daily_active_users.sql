SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS event_date,
       count(DISTINCT userId) AS active_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS paid_users
FROM listen_log
WHERE regexp_matches(userId, '\S')
GROUP BY 1
