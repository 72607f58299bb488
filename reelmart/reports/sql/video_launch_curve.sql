SELECT channel, ((date - upload_day) // 7)::INT AS age_week, count(DISTINCT media_id) AS videos,
       count(*) AS video_days, sum(plays)::BIGINT AS plays, sum(plays) / count(*) AS plays_per_video_day
FROM daily_stats JOIN videos USING (media_id) WHERE date >= upload_day GROUP BY ALL
