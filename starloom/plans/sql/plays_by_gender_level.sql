SELECT u.gender, f.level, count(*) AS plays
FROM {fact_plays_matched} AS f
LEFT JOIN {dim_users_current} AS u ON f.user_id = u.user_id
GROUP BY 1, 2
