SELECT file_path, fetched_at, lag(fetched_at) OVER file AS previous_fetched_at,
       load_count - lag(load_count) OVER file AS load_change,
       play_count - lag(play_count) OVER file AS play_change,
       hours_watched - lag(hours_watched) OVER file AS hours_change
FROM stats_fetches WINDOW file AS (PARTITION BY file_path ORDER BY fetched_at)
QUALIFY previous_fetched_at IS NOT NULL
    AND lag((load_count, play_count, hours_watched)) OVER file IS DISTINCT FROM (load_count, play_count, hours_watched)
