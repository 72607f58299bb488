WITH judged (check_name, violates) AS (
    SELECT 'events_repeated_key', row_number() OVER (PARTITION BY event_key) > 1 FROM plays
    UNION ALL
    SELECT 'events_unknown_media', NOT EXISTS (FROM videos v WHERE v.media_id = p.media_id) FROM plays p
    UNION ALL
    SELECT 'events_null_visitor', visitor_key IS NULL FROM plays
    UNION ALL
    SELECT 'events_without_daily', NOT EXISTS (FROM stats_files s WHERE s.media_id = p.media_id AND s.day = p.day)
    FROM plays p
    UNION ALL
    SELECT 'daily_repeated_day', row_number() OVER (PARTITION BY media_id, day) > 1 FROM stats_files
    UNION ALL
    SELECT 'daily_unknown_media', media_id NOT IN (SELECT media_id FROM videos) FROM stats_files
    UNION ALL
    SELECT 'media_without_daily', media_id NOT IN (SELECT media_id FROM stats_files) FROM videos
    UNION ALL
    SELECT unnest(['events_repeated_key', 'events_unknown_media', 'events_null_visitor', 'events_without_daily',
                   'daily_repeated_day', 'daily_unknown_media', 'media_without_daily']), NULL
)
SELECT check_name, count(violates) AS rows_checked, count(*) FILTER (violates) AS violations, violations = 0 AS passed
FROM judged GROUP BY check_name
