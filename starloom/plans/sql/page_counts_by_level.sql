SELECT page, level, count(*) AS events FROM {distinct_events} AS d GROUP BY 1, 2
