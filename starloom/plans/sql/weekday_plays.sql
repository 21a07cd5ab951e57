SELECT CAST(dayofweek(make_timestamp(ts * 1000)) + 1 AS INTEGER) AS weekday,
       dayname(make_timestamp(ts * 1000)) AS day_name, count(*) AS plays
FROM {distinct_events} AS d
WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY 1, 2
