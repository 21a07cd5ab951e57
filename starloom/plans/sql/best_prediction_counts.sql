SELECT best_prediction, count(*) AS "rows"
FROM {tweet_master_build} AS m
WHERE best_prediction IS NOT NULL
GROUP BY 1
