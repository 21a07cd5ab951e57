SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, count(*) AS plays
FROM {distinct_events} AS d
WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY 1
