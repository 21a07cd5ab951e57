WITH counts AS (
  SELECT 'song_catalog' AS table_name, column_name, non_null, (SELECT count(*) FROM song_catalog) AS n
  FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM song_catalog) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
  UNION ALL
  SELECT 'listen_log' AS table_name, column_name, non_null, (SELECT count(*) FROM listen_log) AS n
  FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM listen_log) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
  UNION ALL
  SELECT 'event_csv_lines' AS table_name, column_name, non_null, (SELECT count(*) FROM event_csv_lines) AS n
  FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM event_csv_lines) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
  UNION ALL
  SELECT 'tweet_archive' AS table_name, column_name, non_null, (SELECT count(*) FROM tweet_archive) AS n
  FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM tweet_archive) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
  UNION ALL
  SELECT 'image_predictions' AS table_name, column_name, non_null, (SELECT count(*) FROM image_predictions) AS n
  FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM image_predictions) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
  UNION ALL
  SELECT 'tweet_engagement' AS table_name, column_name, non_null, (SELECT count(*) FROM tweet_engagement) AS n
  FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM tweet_engagement) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
)
SELECT c.table_name, c.column_name,
       -- Spark's names for the column types these tables use.
       CASE i.data_type
         WHEN 'VARCHAR' THEN 'string'
         WHEN 'BIGINT' THEN 'bigint'
         WHEN 'INTEGER' THEN 'int'
         WHEN 'DOUBLE' THEN 'double'
         WHEN 'BOOLEAN' THEN 'boolean'
         WHEN 'STRUCT(media STRUCT(expanded_url VARCHAR)[])' THEN 'struct<media:array<struct<expanded_url:string>>>'
         ELSE lower(i.data_type) END AS data_type,
       CAST(c.non_null AS BIGINT) AS non_null, CAST(c.n AS BIGINT) AS "rows"
FROM counts AS c
JOIN information_schema.columns AS i ON i.table_name = c.table_name AND i.column_name = c.column_name
