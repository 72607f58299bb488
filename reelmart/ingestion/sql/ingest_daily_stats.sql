SELECT media_id, date,
       try_cast((record -> 'load_count')::VARCHAR AS BIGINT) AS load_count,
       try_cast((record -> 'play_count')::VARCHAR AS BIGINT) AS play_count,
       try_cast((record -> 'hours_watched')::VARCHAR AS DOUBLE) AS hours_watched
FROM landable_records WHERE endpoint = 'stats'
QUALIFY row_number() OVER (PARTITION BY media_id, date ORDER BY end_date DESC, start_date DESC, place DESC) = 1
