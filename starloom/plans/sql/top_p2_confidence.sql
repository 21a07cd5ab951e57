SELECT CAST(row_number() OVER (ORDER BY p2_conf DESC NULLS LAST, tweet_id ASC, dog_stage ASC NULLS FIRST)
            AS INTEGER) AS rank,
       tweet_id, dog_stage, p1_conf, p2_conf, p3_conf, best_prediction
FROM {tweet_master_build} AS m
QUALIFY rank <= 10
