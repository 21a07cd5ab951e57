WITH c AS (
  SELECT p1, count(*) AS tweets FROM {tweet_master_build} AS m WHERE p1_dog GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY tweets DESC, p1 ASC) AS INTEGER) AS rank, p1, tweets
FROM c
QUALIFY rank <= 10
