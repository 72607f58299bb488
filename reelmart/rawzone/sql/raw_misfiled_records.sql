SELECT dataset, file_path, count(*) AS records,
       count(*) FILTER (own_video != regexp_extract(file_path, 'media_id=([^/]+)', 1)) AS wrong_video,
       count(*) FILTER (regexp_full_match(own_day, '\d{4}-\d\d-\d\d') AND own_day NOT LIKE '0000%'
                        AND try_cast(own_day AS DATE) IS NOT NULL
                        AND NOT contains(file_path, '/date=' || own_day || '/')) AS wrong_day
FROM (
    SELECT dataset, file_path,
           CASE dataset WHEN 'metadata' THEN record ->> 'hashed_id'
                        WHEN 'events' THEN record ->> 'media_id' END AS own_video,
           CASE dataset WHEN 'metadata' THEN left(record ->> 'created', 10)
                        WHEN 'events' THEN left(record ->> 'received_at', 10)
                        ELSE record ->> 'date' END AS own_day
    FROM zone_records
)
GROUP BY dataset, file_path HAVING wrong_video + wrong_day > 0
