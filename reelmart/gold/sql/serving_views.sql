SELECT 'dim_media' AS view_name, 'channel,created_at,duration_secs,embed_url,media_id,title' AS column_names,
       count(*) AS row_count
FROM videos
UNION ALL
SELECT 'dim_visitor', 'browser,city,country,ip_address,is_mobile,platform,region,visitor_id', count(*)
FROM (SELECT DISTINCT visitor_key FROM plays)
UNION ALL
SELECT 'fact_visitor_events',
       'date,event_key,media_id,received_at,total_watch_time_hrs_visitor,url,visitor_id,watched_percent_visitor',
       count(*)
FROM plays
UNION ALL
SELECT 'fact_media_engagement_daily',
       'avg_watched_percent_daily,date,load_count_daily,media_id,play_count_daily,play_rate,'
           || 'total_watch_time_hrs_daily,visitor_count_daily',
       count(*)
FROM stats_files
