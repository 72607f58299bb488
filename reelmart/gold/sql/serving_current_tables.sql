WITH batches (batch, until) AS (
    VALUES (1, TIMESTAMPTZ '2026-04-17 00:00:00Z'), (2, TIMESTAMPTZ '2026-04-24 00:00:00Z'), (3, TIMESTAMPTZ 'infinity')
),
media AS (
    SELECT batch, media_id, channel FROM video_fetches JOIN batches ON fetched_at < until
    QUALIFY row_number() OVER (PARTITION BY batch, media_id ORDER BY fetched_at DESC) = 1
),
days AS (
    SELECT * FROM stats_fetches JOIN batches ON fetched_at < until
    QUALIFY row_number() OVER (PARTITION BY batch, file_path ORDER BY fetched_at DESC) = 1
),
merged AS (
    SELECT batch, media_id, visitor_key, first_value(user_agent_details.mobile) OVER (
               PARTITION BY batch, visitor_key ORDER BY played_at DESC NULLS LAST, fetched_at DESC, event_key DESC) AS is_mobile
    FROM plays JOIN batches ON fetched_at < until
    QUALIFY row_number() OVER (PARTITION BY batch, event_key ORDER BY fetched_at DESC) = 1
),
summary AS (
    SELECT batch, channel, count(DISTINCT day) AS active_days,
           sum(play_count)::BIGINT AS total_plays, sum(load_count)::BIGINT AS total_loads,
           round(avg(rate_units)) / 10000 AS avg_play_rate,
           round(sum(hours_watched::DECIMAL(30, 10)), 2)::DOUBLE AS total_watch_hrs
    FROM days JOIN media USING (batch, media_id) GROUP BY ALL
),
audience AS (
    SELECT batch, channel, count(*) AS played, count(DISTINCT visitor_key) AS seen,
           count(DISTINCT visitor_key) FILTER (is_mobile) AS mobile
    FROM merged JOIN media USING (batch, media_id) GROUP BY ALL
)
SELECT summary.*, coalesce(played, 0) AS events, coalesce(seen, 0) AS visitors, coalesce(mobile, 0) AS mobile_visitors
FROM summary LEFT JOIN audience USING (batch, channel)
