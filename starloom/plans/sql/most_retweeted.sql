WITH m AS (SELECT * FROM {tweet_master_build} AS x)
SELECT tweet_id, dog_stage, timestamp, retweet_count, favorite_count, text
FROM m
WHERE retweet_count = (SELECT max(retweet_count) FROM m)
