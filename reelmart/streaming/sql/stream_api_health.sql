SELECT endpoint, to_timestamp(floor(epoch(requested_at) / 60) * 60) AS minute_start, count(*) AS calls,
       count(*) FILTER (http_status = 200) AS ok_calls, count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status IN (500, 502, 503, 504)) AS server_errors,
       count(*) FILTER (http_status IS NULL) AS no_response,
       calls - ok_calls - rate_limited - server_errors - no_response AS other_errors,
       avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT DISTINCT * FROM api_responses) GROUP BY endpoint, minute_start
