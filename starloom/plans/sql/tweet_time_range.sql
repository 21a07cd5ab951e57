SELECT min(timestamp) AS first_tweet, max(timestamp) AS last_tweet FROM {tweet_master_build} AS m
