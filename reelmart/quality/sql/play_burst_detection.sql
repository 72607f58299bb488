WITH bursts AS (
    SELECT visitor_key, played_at,
           count(*) OVER (PARTITION BY visitor_key ORDER BY epoch_us(played_at) RANGE 60000000 PRECEDING) AS size
    FROM timed_plays
)
SELECT visitor_key AS visitor_id, max(size) AS peak_plays,
       first(played_at ORDER BY size DESC, played_at) AS peak_at, count(*) AS total_plays
FROM bursts GROUP BY visitor_key HAVING max(size) >= 10
