WITH states AS (
    SELECT media_id, channel, duration_secs,
           if(fetched_at = min(fetched_at) OVER (PARTITION BY media_id), '-infinity', fetched_at) AS since
    FROM video_fetches
)
SELECT p.media_id, s.channel AS channel_then, p.channel AS channel_now, count(*) AS plays,
       sum(pct * s.duration_secs / 3600) AS hours_then, sum(pct * p.duration_secs / 3600) AS hours_now
FROM channel_plays p ASOF JOIN states s ON p.media_id = s.media_id AND p.played_at >= s.since
WHERE pct IS NOT NULL AND played_at IS NOT NULL GROUP BY ALL
