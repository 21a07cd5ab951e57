SELECT CAST(date_trunc('week', changed_at) AS DATE) AS week_start,
       count(*) FILTER (WHERE from_level = 'free' AND to_level = 'paid') AS upgrades,
       count(*) FILTER (WHERE from_level = 'paid' AND to_level = 'free') AS downgrades
FROM {user_level_changes} AS c
GROUP BY 1
