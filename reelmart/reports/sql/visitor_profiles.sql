SELECT visitor_key AS visitor_id, count(*) AS plays, count(DISTINCT media_id) AS videos,
       count(DISTINCT day) AS active_days, min(day) AS first_day, max(day) AS last_day, avg(pct) AS avg_percent,
       coalesce(sum(pct * duration_secs / 3600), 0) AS watch_hrs,
       first(media_id ORDER BY video_plays DESC, media_id) AS favourite_media_id
FROM (SELECT *, count(media_id) OVER (PARTITION BY visitor_key, media_id) AS video_plays FROM channel_plays)
WHERE visitor_key IS NOT NULL GROUP BY visitor_key
