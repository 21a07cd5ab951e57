SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month,
       CAST(coalesce(sum(favorite_count), 0) AS BIGINT) AS favorite_count
FROM {tweet_master_build} AS m
WHERE timestamp IS NOT NULL
GROUP BY 1
