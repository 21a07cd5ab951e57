SELECT count(*) AS plays,
       count(*) FILTER (WHERE song_id IS NOT NULL AND artist_id IS NOT NULL) AS matched
FROM {fact_plays_lookup} AS l
