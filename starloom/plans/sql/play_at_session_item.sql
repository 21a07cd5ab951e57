SELECT sessionId AS session_id, itemInSession AS item_in_session, artist, song, CAST(length AS FLOAT) AS length
FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession
                                   ORDER BY source_file DESC, line_number DESC) AS rn
      FROM {event_extract_fields} AS e
      WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL)
WHERE rn = 1
