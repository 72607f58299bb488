WITH early_stats AS (
    SELECT * FROM stats_fetches WHERE fetched_at < TIMESTAMPTZ '2026-04-17 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY fetched_at DESC) = 1
),
early_audience AS (
    SELECT media_id, day, count(DISTINCT visitor_key) AS audience
    FROM plays WHERE fetched_at < TIMESTAMPTZ '2026-04-17 00:00:00+00' GROUP BY ALL
)
SELECT 'before' AS phase, day AS date, count(*) AS row_count,
       sum(play_count)::BIGINT AS plays, sum(audience)::BIGINT AS visitors
FROM early_stats LEFT JOIN early_audience USING (media_id, day) GROUP BY day
UNION ALL
SELECT 'after', date, count(*), sum(play_count_daily)::BIGINT, sum(visitor_count_daily)::BIGINT
FROM daily_rows GROUP BY date
