SELECT media_id, date, record ->> 'event_key' AS event_key, record ->> 'visitor_key' AS visitor_key,
       record ->> 'received_at' AS received_at,
       try_cast((record -> 'percent_viewed')::VARCHAR AS DOUBLE) AS percent_viewed,
       record ->> 'embed_url' AS embed_url
FROM landable_records WHERE endpoint = 'events'
QUALIFY rank() OVER (PARTITION BY media_id, date ORDER BY end_date DESC, start_date DESC) = 1
