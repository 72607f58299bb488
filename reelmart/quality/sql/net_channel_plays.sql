WITH bursting AS (
    SELECT DISTINCT visitor_key, true AS bursts FROM timed_plays
    QUALIFY count(*) OVER (
        PARTITION BY visitor_key ORDER BY epoch_us(played_at) RANGE BETWEEN 60000000 PRECEDING AND CURRENT ROW) >= 10
),
deliveries AS (
    SELECT channel, visitor_key, count(*) OVER (PARTITION BY event_key) AS delivered
    FROM channel_plays QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY fetched_at DESC) = 1
)
SELECT channel, sum(delivered)::BIGINT AS gross_plays, sum(delivered - 1)::BIGINT AS repeats,
       count(bursts) AS burst_plays, count(*) - count(bursts) AS net_plays, net_plays / gross_plays AS net_share
FROM deliveries LEFT JOIN bursting USING (visitor_key) GROUP BY channel
