WITH fetches AS (
    SELECT file_path, bool_and(is_new) AS only_new, bool_or(is_new) AS any_new
    FROM (SELECT *, fetched_at >= TIMESTAMPTZ '2026-04-24 00:00:00+00' AS is_new FROM media_stats) GROUP BY ALL
),
played AS (
    SELECT DISTINCT media_id, day AS date, true AS new_plays
    FROM plays WHERE fetched_at >= TIMESTAMPTZ '2026-04-24 00:00:00+00'
)
SELECT daily_rows.*,
       CASE WHEN only_new THEN 'inserted' WHEN any_new OR new_plays THEN 'refreshed' ELSE 'kept' END AS change
FROM daily_rows JOIN fetches USING (file_path) LEFT JOIN played USING (media_id, date)
