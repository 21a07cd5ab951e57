WITH RECURSIVE r AS (
  SELECT DISTINCT song_id, lower(trim(title, ' ')) AS title, lower(trim(artist_name, ' ')) AS artist, duration
  FROM song_catalog WHERE song_id IS NOT NULL
), link AS (
  SELECT DISTINCT x.song_id AS a, y.song_id AS b
  FROM r AS x JOIN r AS y ON x.title = y.title AND x.artist = y.artist
  WHERE NOT isnan(x.duration) AND NOT isnan(y.duration) AND round(abs(x.duration - y.duration), 5) <= 5
), reach AS (
  SELECT DISTINCT song_id AS a, song_id AS b FROM r
  UNION
  SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a
), masters AS (SELECT a AS song_id, min(b) AS master_id, count(*) AS ids FROM reach GROUP BY a)
SELECT song_id, master_id, ids FROM masters
