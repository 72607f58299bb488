SELECT *, greatest(end_date - start_date + 1, 0)::INT AS window_days, start_date > end_date AS up_to_date
FROM windows
