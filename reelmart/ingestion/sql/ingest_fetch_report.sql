WITH paging AS (
    SELECT media_id, endpoint, start_date, end_date, count(*) FILTER (outcome = 'ok') AS pages,
           bool_or(outcome != 'ok') AS failed, bool_or(NOT is_full) AS ended
    FROM reached_pages GROUP BY ALL
),
totals AS (
    SELECT media_id, endpoint, start_date, end_date,
           count(*) AS found, count(DISTINCT date) AS days, count(*) - count(date) AS undated
    FROM fetched_records GROUP BY ALL
)
SELECT DISTINCT media_id, endpoint, start_date, end_date,
       CASE WHEN failed THEN 'failed_page' WHEN ended IS NOT TRUE THEN 'missing_page'
            WHEN found IS NULL THEN 'no_data' ELSE 'saved' END AS status,
       coalesce(pages, 0)::INT AS pages_read, coalesce(found, 0) AS records,
       if(status = 'saved', days, 0) AS days_saved, if(status = 'saved', undated, 0) AS records_rejected
FROM requests
LEFT JOIN paging USING (media_id, endpoint, start_date, end_date)
LEFT JOIN totals USING (media_id, endpoint, start_date, end_date)
WHERE endpoint IN ('stats', 'events')
