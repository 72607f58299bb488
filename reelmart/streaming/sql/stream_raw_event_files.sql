WITH standing AS (
    SELECT * FROM document_writes WHERE dataset = 'events' AND objects IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY written_at DESC) = 1
)
SELECT file_path, written_at, record ->> 'event_key' AS event_key, record ->> 'media_id' AS media_id,
       record ->> 'visitor_key' AS visitor_key, record ->> 'received_at' AS received_at,
       try_cast((record -> 'percent_viewed')::VARCHAR AS DOUBLE) AS percent_viewed
FROM (SELECT file_path, written_at, unnest(objects) AS record FROM standing)
