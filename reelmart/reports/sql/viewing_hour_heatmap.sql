WITH timed AS (
    SELECT *, isodow(timezone('UTC', played_at)) AS weekday, hour(timezone('UTC', played_at)) AS hour
    FROM channel_plays WHERE played_at IS NOT NULL
),
cells AS (SELECT * FROM (SELECT DISTINCT channel FROM timed), range(1, 8) AS d (weekday), range(24) AS h (hour))
SELECT channel, weekday::INT AS weekday, hour::INT AS hour,
       count(event_key) AS plays, count(DISTINCT visitor_key) AS visitors,
       count(event_key) / sum(count(event_key)) OVER (PARTITION BY channel) AS play_share, avg(pct) AS avg_percent
FROM cells LEFT JOIN timed USING (channel, weekday, hour) GROUP BY channel, weekday, hour
