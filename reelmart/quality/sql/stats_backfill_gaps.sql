WITH missing AS (
    SELECT media_id, unnest(generate_series(
               greatest(upload_day, DATE '2026-03-06'), DATE '2026-04-30', INTERVAL 1 DAY))::DATE AS date
    FROM tracked_media LEFT JOIN videos USING (media_id)
    EXCEPT
    SELECT media_id, date FROM daily_stats
)
SELECT media_id, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS gap_days
FROM (SELECT *, date - (row_number() OVER (PARTITION BY media_id ORDER BY date))::INT AS gap FROM missing)
GROUP BY media_id, gap
