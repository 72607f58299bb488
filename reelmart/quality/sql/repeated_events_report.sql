WITH revised AS (
    SELECT *, arg_min_null(percent_viewed, fetched_at) OVER play
              IS DISTINCT FROM arg_max_null(percent_viewed, fetched_at) OVER play AS is_revised
    FROM play_events WINDOW play AS (PARTITION BY media_id, event_key)
)
SELECT media_id, count(*) AS row_count, count(DISTINCT event_key) AS distinct_events,
       row_count - count(DISTINCT (event_key, fetched_at)) AS exact_copies,
       row_count - distinct_events - exact_copies AS redeliveries,
       count(DISTINCT event_key) FILTER (is_revised) AS revised_events, row_count / distinct_events AS inflation
FROM revised GROUP BY media_id
