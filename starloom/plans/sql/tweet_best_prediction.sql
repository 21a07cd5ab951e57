SELECT tweet_id,
       CAST(CASE WHEN p1_conf IS NULL OR p2_conf IS NULL OR p3_conf IS NULL THEN NULL
                 WHEN p1_conf >= p2_conf AND p1_conf >= p3_conf THEN 1
                 WHEN p2_conf >= p3_conf THEN 2
                 ELSE 3 END AS INTEGER) AS best_prediction
FROM image_predictions
