SELECT try_cast(regexp_extract(record ->> 'received_at', '^\d{4}-\d\d-\d\d') AS DATE) AS date,
       count(DISTINCT file_path) AS source_files, count(*) AS records,
       count(DISTINCT record ->> 'media_id') AS videos, count(DISTINCT record ->> 'visitor_key') AS visitors
FROM zone_records WHERE dataset = 'events' GROUP BY ALL
