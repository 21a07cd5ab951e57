SELECT userId AS user_id, sessionId AS session_id, itemInSession AS item_in_session, artist, song,
       firstName AS first_name, lastName AS last_name
FROM (SELECT *, row_number() OVER (PARTITION BY userId, sessionId, itemInSession
                                   ORDER BY source_file DESC, line_number DESC) AS rn
      FROM {event_extract_fields} AS e
      WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND itemInSession IS NOT NULL)
WHERE rn = 1
