SELECT channel, least(number, 10)::INT AS view_number,
       count(*) AS plays, count(DISTINCT visitor_key) AS visitors, avg(pct) AS avg_percent
FROM (
    SELECT *, row_number() OVER (PARTITION BY visitor_key, media_id ORDER BY played_at, event_key) AS number
    FROM timed_plays JOIN videos USING (media_id)
)
GROUP BY ALL
