WITH RECURSIVE runs AS (
    SELECT account_id, DATE '2026-05-08' AS run_day, * EXCLUDE (account_id) FROM account_runs
    UNION ALL
    SELECT account_id, end_date, start_date,
           CASE WHEN start_date > end_date THEN 'up_to_date' WHEN failed > 0 THEN 'failed'
                ELSE 'complete' END AS status,
           failed, events, if(status = 'complete', end_date, watermark)
    FROM (
        SELECT account_id, watermark, start_date, end_date,
               count(*) FILTER (start_date <= end_date AND succeeded IS NOT TRUE) AS failed,
               coalesce(sum(events) FILTER (start_date <= end_date), 0)::BIGINT AS events
        FROM (
            SELECT account_id, watermark, coalesce(watermark + 1, DATE '2026-03-06') AS start_date,
                   run_day + 1 AS end_date
            FROM runs WHERE run_day < DATE '2026-05-10'
        )
        JOIN (SELECT DISTINCT * FROM tracked_media) USING (account_id)
        LEFT JOIN window_results USING (media_id, start_date, end_date)
        GROUP BY ALL
    )
)
SELECT * FROM runs
