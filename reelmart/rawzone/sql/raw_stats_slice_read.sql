SELECT media_id, split_part(file_path, '/', 3)[6:]::DATE AS folder_date,
       try_cast(regexp_extract(record ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
       try_cast((record -> 'load_count')::VARCHAR AS BIGINT) AS load_count,
       try_cast((record -> 'play_count')::VARCHAR AS BIGINT) AS play_count,
       try_cast((record -> 'hours_watched')::VARCHAR AS DOUBLE) AS hours_watched
FROM zone_records JOIN videos ON split_part(file_path, '/', 2) = 'media_id=' || media_id
WHERE dataset = 'stats_by_date' AND channel = 'YouTube'
  AND regexp_full_match(split_part(file_path, '/', 3), 'date=2026-05-0[2-5]')
