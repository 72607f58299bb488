WITH gaps AS (
    SELECT *, epoch_us(played_at) - lag(epoch_us(played_at)) OVER (PARTITION BY visitor_key ORDER BY played_at) AS gap
    FROM plays WHERE played_at IS NOT NULL AND visitor_key IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY visitor_key ORDER BY played_at) AS number
    FROM gaps
)
SELECT visitor_key AS visitor_id, min(played_at) AS started_at, max(played_at) AS ended_at,
       count(DISTINCT event_key) AS plays, count(DISTINCT media_id) AS videos
FROM numbered GROUP BY visitor_key, number
