WITH c AS (
  SELECT TRY_CAST(userId AS BIGINT) AS user_id, count(*) AS plays
  FROM {distinct_events} AS d
  WHERE page = 'NextSong' AND regexp_matches(userId, '\S')
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, user_id ASC NULLS LAST) AS INTEGER) AS rank, user_id, plays
FROM c
QUALIFY rank <= 10
