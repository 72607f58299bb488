WITH landed AS (
    SELECT if(endpoint = 'stats', 'stats_by_date', endpoint) AS dataset,
           concat(dataset, '/media_id=', media_id, '/date=', date, '/') AS folder, record
    FROM landable_records JOIN windows USING (media_id, start_date, end_date)
    WHERE endpoint IN ('metadata', 'stats') AND start_date <= end_date
    QUALIFY row_number() OVER (PARTITION BY endpoint, media_id, date ORDER BY place DESC) = 1
),
whole_zone AS (
    SELECT * FROM zone_records WHERE regexp_extract(file_path, '.*/') NOT IN (SELECT folder FROM landed)
    UNION ALL
    SELECT dataset, folder, 'infinity', record, 1 FROM landed
),
owned AS (
    SELECT account_id, media_id AS folder_id, whole_zone.*
    FROM whole_zone JOIN windows ON split_part(file_path, '/', 2) = 'media_id=' || media_id
    WHERE account_id IN (SELECT account_id FROM account_runs WHERE status != 'failed')
),
media AS (
    SELECT account_id, record ->> 'hashed_id' AS media_id,
           CASE WHEN contains(upper(record ->> 'name'), 'FACEBOOK') THEN 'Facebook'
                WHEN contains(upper(record ->> 'name'), 'YOUTUBE') THEN 'YouTube' ELSE 'Unknown' END AS channel
    FROM owned WHERE dataset = 'metadata'
    QUALIFY row_number() OVER (
        PARTITION BY account_id, media_id ORDER BY written_at DESC, file_path DESC, place DESC) = 1
),
days AS (
    SELECT account_id, folder_id AS media_id,
           try_cast(regexp_extract(record ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
           try_cast((record -> 'load_count')::VARCHAR AS BIGINT) AS loads,
           try_cast((record -> 'play_count')::VARCHAR AS BIGINT) AS plays,
           try_cast((record -> 'hours_watched')::VARCHAR AS DECIMAL(30, 10)) AS hours,
           sign(plays) * sign(loads) * ((20000 * abs(plays) + abs(loads)) // nullif(2 * abs(loads), 0)) AS rate_units
    FROM owned WHERE dataset = 'stats_by_date'
)
SELECT account_id, channel, count(DISTINCT date) AS active_days,
       sum(plays)::BIGINT AS total_plays, sum(loads)::BIGINT AS total_loads,
       round(avg(rate_units)) / 10000 AS avg_play_rate, round(sum(hours), 2)::DOUBLE AS total_watch_hrs
FROM days JOIN media USING (account_id, media_id) GROUP BY ALL
