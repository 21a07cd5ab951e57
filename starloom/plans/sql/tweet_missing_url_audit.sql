WITH e AS (
  SELECT id, entities.media[1].expanded_url AS media_url
  FROM (SELECT *, row_number() OVER (PARTITION BY id
                                     ORDER BY favorite_count DESC, retweet_count DESC, created_at DESC,
                                              entities.media[1].expanded_url DESC NULLS LAST) AS rn
        FROM tweet_engagement)
  WHERE rn = 1
)
SELECT a.tweet_id, a.text, e.media_url
FROM tweet_archive AS a
LEFT JOIN e ON a.tweet_id = e.id
WHERE a.retweeted_status_id IS NULL AND a.in_reply_to_status_id IS NULL AND a.expanded_urls IS NULL
