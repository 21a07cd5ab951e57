SELECT r.request_id, 1::INT AS position, t.artist, t.song, t.length, NULL::VARCHAR AS first_name,
       NULL::VARCHAR AS last_name
FROM lookup_requests r JOIN ({play_at_session_item}) t USING (session_id, item_in_session)
WHERE r.lookup = 'play_at_session_item'
UNION ALL
SELECT r.request_id, (row_number() OVER (PARTITION BY r.request_id ORDER BY t.item_in_session))::INT, t.artist,
       t.song, NULL, t.first_name, t.last_name
FROM lookup_requests r JOIN ({session_playlist}) t USING (user_id, session_id)
WHERE r.lookup = 'session_playlist'
UNION ALL
SELECT r.request_id, (row_number() OVER (PARTITION BY r.request_id ORDER BY t.user_id))::INT, NULL, NULL, NULL,
       t.first_name, t.last_name
FROM lookup_requests r JOIN ({song_listeners}) t USING (song)
WHERE r.lookup = 'song_listeners'
