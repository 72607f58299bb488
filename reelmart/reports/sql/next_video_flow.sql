WITH moves AS (
    SELECT visitor_key, lag(media_id) OVER visitor AS from_media_id, media_id AS to_media_id,
           (epoch_us(played_at) - lag(epoch_us(played_at)) OVER visitor) / 1e6 AS gap
    FROM timed_plays WHERE media_id IS NOT NULL
    WINDOW visitor AS (PARTITION BY visitor_key ORDER BY played_at, event_key)
)
SELECT from_media_id, to_media_id, count(*) AS transitions, count(DISTINCT visitor_key) AS visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY from_media_id) AS share, avg(gap) AS mean_gap_secs
FROM moves WHERE from_media_id != to_media_id AND gap <= 1800 GROUP BY from_media_id, to_media_id
