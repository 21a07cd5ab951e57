SELECT dog_stage, count(*) AS tweets
FROM {tweet_master_build} AS m
WHERE dog_stage IS NOT NULL
GROUP BY 1
