WITH r AS (
  SELECT source_file, CAST(ceil(landed_at / 3600000.0) AS BIGINT) AS run
  FROM log_file_arrivals WHERE landed_at IS NOT NULL
), e AS (
  SELECT r.run, page = 'NextSong' AS play,
         TRY_CAST(CASE WHEN regexp_matches(userId, '\S') THEN userId END AS BIGINT) AS user_id
  FROM r JOIN listen_log USING (source_file)
), first_seen AS (
  SELECT user_id, min(run) AS run FROM e WHERE play AND user_id IS NOT NULL GROUP BY user_id
), t AS (
  SELECT run, count(*) AS files,
         (SELECT count(*) FROM e WHERE e.run = r.run) AS events,
         (SELECT count(*) FROM e WHERE e.run = r.run AND play) AS plays,
         (SELECT count(*) FROM first_seen AS f WHERE f.run = r.run) AS new_listeners
  FROM r GROUP BY run
)
SELECT make_timestamp(run * 3600000000) AS run_at, files, events, plays, new_listeners,
       CAST(sum(plays) OVER (ORDER BY run) AS BIGINT) AS plays_to_date,
       CAST(sum(new_listeners) OVER (ORDER BY run) AS BIGINT) AS listeners_to_date
FROM t
