SELECT file_date, event_date, count(*) AS "rows"
FROM (SELECT TRY_CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})-events[^/]*$', 1) AS DATE) AS file_date,
             CAST(make_timestamp(ts * 1000) AS DATE) AS event_date
      FROM listen_log)
WHERE file_date > event_date
GROUP BY 1, 2
