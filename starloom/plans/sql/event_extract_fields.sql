WITH parts AS (
  SELECT source_file, line_number,
         list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                        lambda f: CASE WHEN f = '' THEN NULL
                                       WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"')
                                       ELSE f END) AS f
  FROM event_csv_lines
  WHERE line_number <> 1
)
SELECT source_file, line_number,
       f[1] AS artist, f[3] AS firstName, f[4] AS gender, TRY_CAST(f[5] AS INTEGER) AS itemInSession,
       f[6] AS lastName, TRY_CAST(f[7] AS DOUBLE) AS length, f[8] AS level, f[9] AS location,
       TRY_CAST(f[13] AS BIGINT) AS sessionId, f[14] AS song, TRY_CAST(f[17] AS BIGINT) AS userId
FROM parts
WHERE f[1] IS NOT NULL
