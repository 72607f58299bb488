SELECT table_name, count(record) AS row_count
FROM (VALUES ('metadata', 'media_metadata'), ('stats_by_date', 'media_stats'), ('events', 'play_events'))
    AS tables (dataset, table_name)
LEFT JOIN zone_records USING (dataset) GROUP BY table_name
