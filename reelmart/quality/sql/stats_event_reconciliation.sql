SELECT media_id, date, plays AS reported_plays, coalesce(received, 0) AS event_plays,
       event_plays - reported_plays AS difference,
       CASE WHEN reported_plays IS NULL THEN 'no_stats' WHEN difference = 0 THEN 'match'
            WHEN event_plays = 0 THEN 'no_events' WHEN difference < 0 THEN 'events_short'
            ELSE 'events_over' END AS status
FROM daily_stats FULL JOIN (
    SELECT media_id, day AS date, count(DISTINCT event_key) AS received
    FROM plays WHERE media_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL
) USING (media_id, date)
