WITH gaps AS (
    SELECT *, epoch_us(played_at) - lag(epoch_us(played_at))
                  OVER (PARTITION BY visitor_key ORDER BY played_at, event_key) AS gap
    FROM timed_plays
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 1800000000)
                      OVER (PARTITION BY visitor_key ORDER BY played_at, event_key) AS number
    FROM gaps
)
SELECT visitor_key AS visitor_id, number::INT AS session_number,
       min(played_at) AS started_at, max(played_at) AS ended_at,
       count(*) AS plays, count(DISTINCT media_id) AS videos,
       first(media_id ORDER BY played_at, event_key) AS entry_media_id,
       last(media_id ORDER BY played_at, event_key) AS exit_media_id, avg(pct) AS avg_percent
FROM numbered GROUP BY ALL
