SELECT song, userId AS user_id, firstName AS first_name, lastName AS last_name
FROM (SELECT *, row_number() OVER (PARTITION BY song, userId ORDER BY source_file DESC, line_number DESC) AS rn
      FROM {event_extract_fields} AS e
      WHERE song IS NOT NULL AND userId IS NOT NULL)
WHERE rn = 1
