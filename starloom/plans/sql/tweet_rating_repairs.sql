SELECT tweet_id,
       CASE WHEN hit THEN TRY_CAST(regexp_extract(text, '([0-9]+)/10', 1) AS INTEGER)
            ELSE rating_numerator END AS rating_numerator,
       CASE WHEN hit THEN 10 ELSE rating_denominator END AS rating_denominator,
       hit AS repaired
FROM (SELECT *, coalesce(rating_denominator <> 10 AND regexp_matches(text, '[0-9]+/10'), false) AS hit
      FROM tweet_archive)
