WITH first_arrivals AS (
    SELECT day AS date, greatest(timezone('UTC', fetched_at)::DATE - day, 0)::INT AS lag_days
    FROM plays QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY fetched_at) = 1
)
SELECT date, lag_days, count(*) AS events,
       sum(events) OVER (PARTITION BY date ORDER BY lag_days) / sum(events) OVER (PARTITION BY date)
           AS cumulative_share
FROM first_arrivals WHERE date IS NOT NULL GROUP BY date, lag_days
