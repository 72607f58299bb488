WITH early_videos AS (
    SELECT media_id, arg_max_null(duration_secs, fetched_at) AS early_duration
    FROM video_fetches WHERE fetched_at < TIMESTAMPTZ '2026-04-17 00:00:00+00' GROUP BY ALL
)
SELECT media_id, day AS date, count(*) AS row_count,
       sum(round(percent_viewed * if(in_range, duration_secs, early_duration) / 3600, 6)) AS watch_hrs
FROM (SELECT *, day BETWEEN DATE '2026-04-11' AND DATE '2026-04-17' AS in_range FROM channel_plays)
LEFT JOIN early_videos USING (media_id)
WHERE in_range OR fetched_at < TIMESTAMPTZ '2026-04-17 00:00:00+00'
GROUP BY ALL
