SELECT media_id, day AS date, count(*) FILTER (early) AS first_run_events,
       count(*) FILTER (early OR reopened) AS final_events,
       count(*) FILTER (NOT early AND NOT reopened) AS missed_events
FROM (
    SELECT *, fetched_at < TIMESTAMPTZ '2026-04-28 00:00:00+00' AS early, day >= DATE '2026-04-27' AS reopened
    FROM plays WHERE media_id != '' AND day IS NOT NULL
)
GROUP BY ALL
