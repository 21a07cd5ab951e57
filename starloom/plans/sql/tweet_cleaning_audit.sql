WITH master AS (
  SELECT m.*, a.retweeted_status_id, a.in_reply_to_status_id
  FROM {tweet_master_build} AS m LEFT JOIN tweet_archive AS a ON m.tweet_id = a.tweet_id
), counted AS (
  SELECT count(retweeted_status_id) AS retweet, count(in_reply_to_status_id) AS reply,
         count(*) FILTER (WHERE name = 'None') AS name_none,
         count(*) FILTER (WHERE rating_denominator <> 10) AS denominator_not_10,
         count(*) FILTER (WHERE coalesce(expanded_urls, '') = '') AS missing_url,
         (SELECT count(*) FROM image_predictions WHERE len(list_filter([p1, p2, p3],
            lambda p: regexp_matches(p, '[a-z]') AND NOT regexp_matches(p, '[A-Z]'))) > 0) AS lower_case_label,
         (SELECT count(*) FROM image_predictions WHERE concat(p1, p2, p3) LIKE '%\_%' ESCAPE '\') AS underscore_label
  FROM tweet_archive
), left_over AS (
  SELECT count(retweeted_status_id) AS retweet, count(in_reply_to_status_id) AS reply,
         count(*) FILTER (WHERE name = 'None') AS name_none,
         count(*) FILTER (WHERE rating_denominator <> 10) AS denominator_not_10,
         count(*) FILTER (WHERE coalesce(expanded_urls, '') = '') AS missing_url,
         count(*) FILTER (WHERE len(list_filter([p1, p2, p3],
            lambda p: regexp_matches(p, '[a-z]') AND NOT regexp_matches(p, '[A-Z]'))) > 0) AS lower_case_label,
         count(*) FILTER (WHERE concat(p1, p2, p3) LIKE '%\_%' ESCAPE '\') AS underscore_label
  FROM master
)
SELECT b.issue, b.before, a.after
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME issue VALUE before) AS b
JOIN (UNPIVOT left_over ON COLUMNS(*) INTO NAME issue VALUE after) AS a USING (issue)
