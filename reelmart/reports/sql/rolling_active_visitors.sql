WITH visits AS (
    SELECT DISTINCT channel, visitor_key, day FROM channel_plays WHERE day IS NOT NULL AND visitor_key IS NOT NULL
),
calendar AS (
    SELECT channel, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date
    FROM visits GROUP BY channel
)
SELECT c.channel, date, count(DISTINCT visitor_key) FILTER (day = date) AS visitors_1d,
       count(DISTINCT visitor_key) FILTER (day > date - 7) AS visitors_7d,
       count(DISTINCT visitor_key) AS visitors_28d, visitors_1d / nullif(visitors_28d, 0) AS stickiness
FROM calendar c LEFT JOIN visits v ON v.channel = c.channel AND day BETWEEN date - 27 AND date
GROUP BY c.channel, date
