WITH timed AS (
    SELECT media_id, start_date, end_date AS run_day, min(requested_at) AS began,
           max(epoch_us(requested_at) + 1000::BIGINT * coalesce(elapsed_ms, 0)) AS ended,
           sum(coalesce(elapsed_ms, 0)) AS took, epoch_us(max(requested_at)) - epoch_us(min(requested_at)) AS lost,
           count(*) AS calls, count(*) FILTER (attempt > 1) AS retries
    FROM tries GROUP BY media_id, endpoint, start_date, end_date, page
)
SELECT account_id, start_date, run_day, media_id, min(began) AS started_at,
       (max(ended) - epoch_us(min(began))) / 1e6 AS elapsed_secs, sum(took) / 1e3 AS request_secs,
       sum(lost) / 1e6 AS retry_secs, sum(calls)::BIGINT AS calls, sum(retries)::BIGINT AS retries
FROM timed LEFT JOIN (SELECT DISTINCT * FROM tracked_media) USING (media_id)
GROUP BY GROUPING SETS ((account_id, start_date, run_day, media_id), (account_id, start_date, run_day))
