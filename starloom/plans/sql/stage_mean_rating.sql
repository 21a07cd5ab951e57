SELECT dog_stage, avg(rating_numerator) AS mean_numerator
FROM {tweet_master_build} AS m
WHERE rating_denominator = 10 AND dog_stage IS NOT NULL
GROUP BY 1
