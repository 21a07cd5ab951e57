WITH asked AS (
    SELECT song, artist, length, count(*) AS plays FROM listen_log
    WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND NOT isnan(length)
    GROUP BY song, artist, length
), best AS (
    SELECT a.song, a.artist, a.length, c.song_id, c.artist_id, round(abs(c.duration - a.length), 5) AS seconds_off
    FROM asked AS a JOIN song_catalog AS c
        ON lower(trim(c.title, ' ')) = lower(trim(a.song, ' '))
        AND lower(trim(c.artist_name, ' ')) = lower(trim(a.artist, ' '))
    WHERE round(abs(c.duration - a.length), 5) <= 5
    QUALIFY row_number() OVER (
        PARTITION BY a.song, a.artist, a.length
        ORDER BY seconds_off, c.title <> a.song OR c.artist_name <> a.artist, c.song_id, c.artist_id) = 1
)
SELECT song, artist, length, plays, song_id, artist_id, seconds_off
FROM asked LEFT JOIN best USING (song, artist, length)
