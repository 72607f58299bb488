WITH media AS (
    SELECT record ->> 'hashed_id' AS media_id, try_cast((record -> 'duration')::VARCHAR AS DOUBLE) AS duration
    FROM zone_records WHERE dataset = 'metadata'
    QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY written_at DESC, file_path DESC, place DESC) = 1
),
zone_events AS (
    SELECT record ->> 'media_id' AS media_id, record ->> 'visitor_key' AS visitor_key,
           try_cast((record -> 'percent_viewed')::VARCHAR AS DOUBLE) AS percent_viewed
    FROM zone_records WHERE dataset = 'events'
)
SELECT table_name, media_id, count(*) AS row_count, sum(measure) AS total
FROM (
    SELECT 'dim_media' AS table_name, media_id, duration AS measure FROM media
    UNION ALL
    SELECT 'dim_visitor', NULL, NULL FROM zone_events GROUP BY visitor_key
    UNION ALL
    SELECT 'fact_visitor_events', media_id, round(percent_viewed * duration / 3600, 6)
    FROM zone_events LEFT JOIN media USING (media_id)
    UNION ALL
    SELECT 'fact_media_engagement_daily', regexp_extract(file_path, 'media_id=([^/]+)', 1),
           try_cast((record -> 'hours_watched')::VARCHAR AS DOUBLE)
    FROM zone_records WHERE dataset = 'stats_by_date'
)
GROUP BY ALL
