SELECT file_path, record ->> 'event_key' AS event_key, record ->> 'media_id' AS media_id,
       record ->> 'visitor_key' AS visitor_key, record ->> 'received_at' AS received_at,
       try_cast((record -> 'percent_viewed')::VARCHAR AS DOUBLE) AS percent_viewed,
       record ->> 'embed_url' AS embed_url, record ->> 'ip' AS ip,
       record ->> 'country' AS country, record ->> 'region' AS region, record ->> 'city' AS city,
       record ->> '$.user_agent_details.browser' AS browser,
       record ->> '$.user_agent_details.platform' AS platform,
       CASE (record -> '$.user_agent_details.mobile')::VARCHAR
            WHEN 'true' THEN true WHEN 'false' THEN false END AS mobile
FROM zone_records WHERE dataset = 'events'
