WITH a AS (
  SELECT *, coalesce(rating_denominator <> 10 AND regexp_matches(text, '[0-9]+/10'), false) AS hit
  FROM tweet_archive
  WHERE retweeted_status_id IS NULL AND in_reply_to_status_id IS NULL
), st AS (
  SELECT tweet_id, doggo AS dog_stage FROM a WHERE doggo IS NOT NULL AND doggo <> 'None'
  UNION ALL SELECT tweet_id, floofer FROM a WHERE floofer IS NOT NULL AND floofer <> 'None'
  UNION ALL SELECT tweet_id, pupper FROM a WHERE pupper IS NOT NULL AND pupper <> 'None'
  UNION ALL SELECT tweet_id, puppo FROM a WHERE puppo IS NOT NULL AND puppo <> 'None'
  UNION ALL SELECT tweet_id, NULL FROM a
  WHERE coalesce(nullif(doggo, 'None'), nullif(floofer, 'None'), nullif(pupper, 'None'),
                 nullif(puppo, 'None')) IS NULL
), p AS (
  SELECT tweet_id, jpg_url,
         CASE WHEN p1 IS NULL THEN NULL ELSE array_to_string(list_transform(
           regexp_extract_all(replace(p1, '_', ' '), '(\p{L}+|[^\p{L}]+)'),
           lambda x: upper(x[1]) || lower(x[2:])), '') END AS p1, p1_conf, p1_dog,
         CASE WHEN p2 IS NULL THEN NULL ELSE array_to_string(list_transform(
           regexp_extract_all(replace(p2, '_', ' '), '(\p{L}+|[^\p{L}]+)'),
           lambda x: upper(x[1]) || lower(x[2:])), '') END AS p2, p2_conf, p2_dog,
         CASE WHEN p3 IS NULL THEN NULL ELSE array_to_string(list_transform(
           regexp_extract_all(replace(p3, '_', ' '), '(\p{L}+|[^\p{L}]+)'),
           lambda x: upper(x[1]) || lower(x[2:])), '') END AS p3, p3_conf, p3_dog,
         CAST(CASE WHEN p1_conf IS NULL OR p2_conf IS NULL OR p3_conf IS NULL THEN NULL
                   WHEN p1_conf >= p2_conf AND p1_conf >= p3_conf THEN 1
                   WHEN p2_conf >= p3_conf THEN 2
                   ELSE 3 END AS INTEGER) AS best_prediction
  FROM image_predictions
), e AS (
  SELECT id, retweet_count, favorite_count, created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id
                                     ORDER BY favorite_count DESC, retweet_count DESC, created_at DESC,
                                              entities.media[1].expanded_url DESC NULLS LAST) AS rn
        FROM tweet_engagement)
  WHERE rn = 1
)
SELECT a.tweet_id,
       CAST(try_strptime(a.timestamp, '%Y-%m-%d %H:%M:%S %z') AT TIME ZONE 'UTC' AS TIMESTAMP) AS timestamp,
       a.source, a.text, a.expanded_urls,
       CASE WHEN a.hit THEN TRY_CAST(regexp_extract(a.text, '([0-9]+)/10', 1) AS INTEGER)
            ELSE a.rating_numerator END AS rating_numerator,
       CASE WHEN a.hit THEN 10 ELSE a.rating_denominator END AS rating_denominator,
       nullif(a.name, 'None') AS name, st.dog_stage,
       p.jpg_url, p.p1, p.p1_conf, p.p1_dog, p.p2, p.p2_conf, p.p2_dog, p.p3, p.p3_conf, p.p3_dog,
       e.retweet_count, e.favorite_count, e.created_at, p.best_prediction
FROM a
JOIN st ON a.tweet_id = st.tweet_id
LEFT JOIN p ON a.tweet_id = p.tweet_id
LEFT JOIN e ON a.tweet_id = e.id
