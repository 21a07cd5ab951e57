WITH counted AS (
  SELECT start_time, 'logged' AS load FROM {stage_events} AS s WHERE page = 'NextSong'
  UNION ALL SELECT make_timestamp(ts * 1000), 'distinct' FROM {distinct_events} AS d WHERE page = 'NextSong'
  UNION ALL SELECT make_timestamp(start_time * 1000), 'upsert' FROM {fact_plays_lookup} AS f WHERE song_id IS NOT NULL
  UNION ALL SELECT start_time, 'warehouse' FROM {fact_plays_matched} AS f
  UNION ALL SELECT start_time, 'lake' FROM {fact_plays_matched} AS f
  UNION ALL SELECT start_time, 'refresh' FROM {fact_plays_hashed} AS f
  UNION ALL SELECT start_time, 'refresh_matched' FROM {fact_plays_hashed} AS f WHERE song_id IS NOT NULL
)
SELECT CAST(start_time AS DATE) AS play_date,
       count(*) FILTER (WHERE load = 'logged') AS logged,
       count(*) FILTER (WHERE load = 'distinct') AS distinct_events,
       count(*) FILTER (WHERE load = 'upsert') AS upsert_matched,
       count(*) FILTER (WHERE load = 'warehouse') AS warehouse_rows,
       count(*) FILTER (WHERE load = 'lake') AS lake_rows,
       count(*) FILTER (WHERE load = 'refresh') AS refresh_rows,
       count(*) FILTER (WHERE load = 'refresh_matched') AS refresh_matched
FROM counted
WHERE start_time IS NOT NULL
GROUP BY play_date
