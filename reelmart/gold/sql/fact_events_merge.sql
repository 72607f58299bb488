SELECT * EXCLUDE (fetched_at), min(fetched_at) OVER (PARTITION BY event_key) AS first_fetched_at,
       fetched_at AS last_fetched_at
FROM event_rows QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY fetched_at DESC) = 1
