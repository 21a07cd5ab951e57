SELECT tweet_id, doggo AS dog_stage FROM tweet_archive WHERE doggo IS NOT NULL AND doggo <> 'None'
UNION ALL
SELECT tweet_id, floofer FROM tweet_archive WHERE floofer IS NOT NULL AND floofer <> 'None'
UNION ALL
SELECT tweet_id, pupper FROM tweet_archive WHERE pupper IS NOT NULL AND pupper <> 'None'
UNION ALL
SELECT tweet_id, puppo FROM tweet_archive WHERE puppo IS NOT NULL AND puppo <> 'None'
UNION ALL
SELECT tweet_id, NULL FROM tweet_archive
WHERE coalesce(nullif(doggo, 'None'), nullif(floofer, 'None'), nullif(pupper, 'None'),
               nullif(puppo, 'None')) IS NULL
