WITH visits AS (
    SELECT DISTINCT visitor_key, media_id, day,
           min(day) OVER (PARTITION BY visitor_key) AS first_day,
           min(day) OVER (PARTITION BY visitor_key, media_id) AS first_view
    FROM plays WHERE day IS NOT NULL AND visitor_key IS NOT NULL AND media_id IS NOT NULL
)
SELECT media_id, day AS date, count(*) AS visitors, count(*) FILTER (day = first_day) AS new_visitors,
       count(*) FILTER (day > first_view) AS returning_visitors,
       count(*) FILTER (day > first_day AND day = first_view) AS crossover_visitors
FROM visits GROUP BY ALL
