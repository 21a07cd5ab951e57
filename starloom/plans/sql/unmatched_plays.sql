WITH e AS (SELECT * FROM {distinct_events} AS d WHERE page = 'NextSong'),
exact AS (SELECT DISTINCT title, artist_name, duration FROM song_catalog),
whole AS (SELECT DISTINCT title, artist_name,
                 CASE WHEN isnan(duration) THEN NULL ELSE trunc(duration) END AS w FROM song_catalog),
u AS (
  SELECT e.song, e.artist, e.length FROM e
  WHERE NOT EXISTS (SELECT 1 FROM exact x
                    WHERE x.title = e.song AND x.artist_name = e.artist AND x.duration = e.length)
),
flagged AS (
  SELECT u.song, u.artist,
         EXISTS (SELECT 1 FROM whole w
                 WHERE w.title = u.song AND w.artist_name = u.artist
                   AND w.w = CASE WHEN isnan(u.length) THEN NULL ELSE trunc(u.length) END) AS hit
  FROM u
)
SELECT song, artist, count(*) AS plays, count(*) FILTER (WHERE hit) AS whole_second_matches
FROM flagged
GROUP BY 1, 2
