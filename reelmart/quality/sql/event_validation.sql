SELECT event_key, fetched_at, media_id, visitor_key, received_at, percent_viewed,
       concat_ws(',',
           CASE WHEN media_id IS NULL THEN 'no_media' END,
           CASE WHEN media_id IS NOT NULL AND channel IS NULL THEN 'unknown_media' END,
           CASE WHEN coalesce(visitor_key, '') = '' THEN 'no_visitor' END,
           CASE WHEN day IS NULL THEN 'bad_date' END,
           CASE WHEN played_at IS NULL THEN 'bad_time' END,
           CASE WHEN percent_viewed IS NULL THEN 'no_percent' WHEN pct IS NULL THEN 'bad_percent' END) AS reasons
FROM plays LEFT JOIN videos USING (media_id) WHERE reasons != ''
