WITH touches AS (
    SELECT visitor_key, coalesce(channel, 'Unknown') AS channel, pct,
           row_number() OVER (PARTITION BY visitor_key ORDER BY played_at, event_key) AS place
    FROM timed_plays LEFT JOIN videos USING (media_id)
),
journeys AS (SELECT visitor_key, min(place) AS length FROM touches WHERE pct >= 0.95 GROUP BY ALL)
SELECT channel, count(*) FILTER (place = 1) AS first_touch, count(*) FILTER (place = length) AS last_touch,
       sum(1 / length) AS linear_credit
FROM touches JOIN journeys USING (visitor_key) WHERE place <= length GROUP BY channel
