WITH idle AS (
    SELECT media_id, day, day - (row_number() OVER (PARTITION BY media_id ORDER BY day))::INT AS streak
    FROM dated_stats GROUP BY media_id, day HAVING count(*) = count(*) FILTER (load_count = 0)
)
SELECT media_id, min(day) AS idle_from, max(day) AS idle_to, count(*)::INT AS idle_days,
       max(day) = last_day AS ongoing
FROM idle JOIN (SELECT media_id, max(day) AS last_day FROM dated_stats GROUP BY ALL) USING (media_id)
GROUP BY media_id, streak, last_day HAVING count(*) >= 3
