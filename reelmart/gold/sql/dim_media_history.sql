WITH changes AS (
    SELECT * FROM video_fetches
    QUALIFY lag((title, duration_secs)) OVER (PARTITION BY media_id ORDER BY fetched_at)
            IS DISTINCT FROM (title, duration_secs)
)
SELECT media_id, (row_number() OVER video)::INT AS version, title, duration_secs, channel,
       fetched_at AS valid_from, lead(fetched_at) OVER video AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW video AS (PARTITION BY media_id ORDER BY fetched_at)
