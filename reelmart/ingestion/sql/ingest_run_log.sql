WITH RECURSIVE runs AS (
    SELECT DISTINCT account_id, start_date, end_date FROM windows
    UNION ALL
    SELECT account_id,
           if(start_date <= end_date AND bool_and(succeeded IS TRUE), end_date + 1, start_date), end_date + 1
    FROM runs JOIN tracked_media USING (account_id) LEFT JOIN window_results USING (media_id, start_date, end_date)
    WHERE end_date < DATE '2026-05-10' GROUP BY account_id, start_date, end_date
),
run_videos AS (
    SELECT DISTINCT * FROM runs JOIN tracked_media USING (account_id)
),
asked AS (
    SELECT media_id, start_date, end_date, unnest(['metadata', 'stats', 'events']) AS endpoint, 1 AS page FROM run_videos
    UNION ALL
    SELECT media_id, start_date, end_date, endpoint, page + 1 FROM reached_pages WHERE is_full
),
answered AS (
    SELECT *, coalesce(outcome, 'unrecorded') AS result,
           if(result = 'ok', NULL, list_position(['metadata', 'stats', 'events'], endpoint)) AS failed_as
    FROM asked LEFT JOIN requests USING (media_id, start_date, end_date, endpoint, page) WHERE start_date <= end_date
)
SELECT end_date AS run_day, media_id, account_id,
       CASE WHEN start_date > end_date THEN 'up_to_date' WHEN count(failed_as) > 0 THEN 'failed' ELSE 'complete' END AS status,
       count(page) AS requests, coalesce(sum(answered.tries), 0)::BIGINT AS tries,
       coalesce(sum(wait_secs), 0)::BIGINT AS wait_secs,
       arg_min(endpoint, failed_as) AS failed_endpoint, arg_min(page, failed_as) AS failed_page,
       arg_min(result, failed_as) AS reason, arg_min([final_status], failed_as)[1] AS http_status
FROM run_videos LEFT JOIN answered USING (media_id, start_date, end_date)
GROUP BY media_id, account_id, start_date, end_date
