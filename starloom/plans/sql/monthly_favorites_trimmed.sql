WITH mf AS (SELECT * FROM {monthly_favorites} AS x)
SELECT month, favorite_count FROM mf
WHERE month > (SELECT min(month) FROM mf) AND month < (SELECT max(month) FROM mf)
