-- The cleaned inputs that the definitions of all jobs build on.
WITH plays AS (
    SELECT *,
           CASE WHEN regexp_matches(received_at, '^\d{4}-\d\d-\d\d') AND received_at NOT LIKE '0000%'
                THEN try_cast(left(received_at, 10) AS DATE) END AS day,
           CASE WHEN day IS NOT NULL AND regexp_full_match(
                    received_at, '.{10}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                THEN try_cast(received_at || if(regexp_matches(received_at, 'T.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ)
                END AS played_at,
           CASE WHEN percent_viewed BETWEEN 0 AND 1 THEN percent_viewed END AS pct
    FROM play_events
),
latest_plays AS (
    SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY fetched_at DESC) = 1
),
timed_plays AS (
    SELECT * FROM latest_plays WHERE played_at IS NOT NULL AND visitor_key IS NOT NULL
),
video_fetches AS (
    SELECT DISTINCT hashed_id AS media_id, name AS title, duration AS duration_secs, fetched_at,
           CASE WHEN contains(upper(name), 'FACEBOOK') THEN 'Facebook'
                WHEN contains(upper(name), 'YOUTUBE') THEN 'YouTube' ELSE 'Unknown' END AS channel,
           CASE WHEN regexp_matches(created, '^\d{4}-\d\d-\d\d') AND created NOT LIKE '0000%'
                THEN try_cast(left(created, 10) AS DATE) END AS upload_day,
           CASE WHEN upload_day IS NOT NULL AND regexp_full_match(
                    created, '.{10}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                THEN try_cast(created || if(regexp_matches(created, 'T.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ)
                END AS created_at
    FROM media_metadata
),
videos AS (
    SELECT * EXCLUDE (fetched_at) FROM video_fetches
    QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY fetched_at DESC) = 1
),
channel_plays AS (
    SELECT plays.*, coalesce(channel, 'Unknown') AS channel, duration_secs
    FROM plays LEFT JOIN videos USING (media_id)
),
stats_fetches AS (
    SELECT DISTINCT * EXCLUDE (date), date AS date_text,
           regexp_extract(file_path, 'media_id=([^/]+)', 1) AS media_id,
           CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date NOT LIKE '0000%'
                THEN try_cast(date AS DATE) END AS day,
           -- The play rate in ten-thousandths, rounded half away from zero in whole numbers.
           sign(play_count) * sign(load_count)
               * ((20000 * abs(play_count) + abs(load_count)) // nullif(2 * abs(load_count), 0)) AS rate_units
    FROM media_stats
),
stats_files AS (
    SELECT * FROM stats_fetches QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY fetched_at DESC) = 1
),
dated_stats AS (
    SELECT * FROM stats_files WHERE media_id != '' AND day IS NOT NULL
),
daily_stats AS (
    SELECT media_id, day AS date, date_trunc('week', day)::DATE AS week_start,
           sum(coalesce(load_count, 0))::BIGINT AS loads,
           sum(coalesce(play_count, 0))::BIGINT AS plays,
           sum(coalesce(hours_watched, 0)) AS watch_hrs
    FROM dated_stats GROUP BY ALL
),
event_rows AS (
    SELECT media_id, event_key, visitor_key AS visitor_id, played_at AS received_at, day AS date,
           percent_viewed AS watched_percent_visitor, embed_url AS url,
           round(percent_viewed * duration_secs / 3600, 6) AS total_watch_time_hrs_visitor, fetched_at
    FROM channel_plays
),
daily_rows AS (
    SELECT file_path, media_id, day AS date, load_count AS load_count_daily, play_count AS play_count_daily,
           visitors AS visitor_count_daily, rate_units / 10000 AS play_rate,
           hours_watched AS total_watch_time_hrs_daily, mean AS avg_watched_percent_daily
    FROM stats_files LEFT JOIN (
        SELECT media_id, day, count(DISTINCT visitor_key) AS visitors, avg(percent_viewed) AS mean
        FROM plays GROUP BY ALL
    ) USING (media_id, day)
),
channel_rows AS (
    SELECT channel, count(DISTINCT day) AS active_days,
           sum(play_count)::BIGINT AS total_plays, sum(load_count)::BIGINT AS total_loads,
           round(avg(rate_units)) / 10000 AS avg_play_rate,
           round(sum(hours_watched::DECIMAL(30, 10)), 2)::DOUBLE AS total_watch_hrs
    FROM stats_files JOIN videos USING (media_id) GROUP BY ALL
),
-- `objects` lists a document's records, and is null if it is corrupt.
document_writes AS (
    SELECT *, split_part(file_path, '/', 1) AS dataset, try_cast(content AS JSON) AS doc,
           CASE json_type(doc) WHEN 'OBJECT' THEN [doc] WHEN 'ARRAY' THEN doc -> '$[*]' END AS items,
           CASE WHEN len([i FOR i IN items IF json_type(i) = 'OBJECT']) = len(items) THEN items END AS objects
    FROM (SELECT DISTINCT * FROM raw_files)
    WHERE regexp_full_match(file_path, '(metadata|stats_by_date|events)/[^/]*/[^/]*/[^/]*\.json')
),
zone_files AS (
    SELECT * FROM document_writes QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY written_at DESC) = 1
),
zone_records AS (
    SELECT dataset, file_path, written_at, unnest(objects) AS record, generate_subscripts(objects, 1) AS place
    FROM zone_files
),
tries AS (
    SELECT *, attempt BETWEEN 1 AND 3 AS counts,
           coalesce(http_status IN (429, 500, 502, 503, 504), true) AS transient,
           min(attempt) FILTER (counts AND NOT transient)
               OVER (PARTITION BY media_id, endpoint, start_date, end_date, page) AS answer
    FROM (SELECT DISTINCT * FROM api_responses)
),
requests AS (
    SELECT *,
           CASE WHEN endpoint = 'metadata' AND json_type(doc) = 'OBJECT' THEN [doc]
                WHEN endpoint != 'metadata' AND json_type(doc) = 'ARRAY' THEN doc -> '$[*]' END AS items,
           CASE WHEN final_status IS NULL THEN 'exhausted'
                WHEN final_status != 200 THEN 'refused'
                WHEN len([i FOR i IN items IF json_type(i) = 'OBJECT']) = len(items) THEN 'ok'
                ELSE 'bad_body' END AS outcome
    FROM (
        SELECT media_id, endpoint, start_date, end_date, page,
               max(http_status) FILTER (attempt = answer) AS final_status,
               try_cast(max(body) FILTER (attempt = answer) AS JSON) AS doc,
               count(*) FILTER (counts AND attempt <= coalesce(answer, 3))::INT AS tries,
               coalesce(sum(2 ** attempt) FILTER (counts AND attempt < coalesce(answer, 4)), 0)::INT AS wait_secs
        FROM tries GROUP BY ALL
    )
),
-- The pages that paging gets to: all before them are there, and full.
reached_pages AS (
    SELECT *, endpoint = 'events' AND outcome = 'ok' AND len(items) >= 100 AS is_full
    FROM requests WHERE page >= 1
    QUALIFY page - 1 = count(*) FILTER (is_full) OVER (
        PARTITION BY media_id, endpoint, start_date, end_date ORDER BY page
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
complete_fetches AS (
    SELECT media_id, endpoint, start_date, end_date FROM reached_pages WHERE outcome = 'ok' AND NOT is_full
),
fetched_records AS (
    SELECT *,
           CASE endpoint WHEN 'metadata' THEN left(record ->> 'created', 10) WHEN 'stats' THEN record ->> 'date'
                ELSE left(record ->> 'received_at', 10) END AS day_text,
           coalesce(CASE WHEN regexp_full_match(day_text, '\d{4}-\d\d-\d\d') AND day_text NOT LIKE '0000%'
                         THEN try_cast(day_text AS DATE) END,
                    CASE WHEN endpoint = 'metadata' THEN end_date END) AS date
    FROM (
        SELECT media_id, endpoint, start_date, end_date,
               unnest(items) AS record, generate_subscripts(items, 1) AS place
        FROM reached_pages WHERE outcome = 'ok'
    )
),
landable_records AS (
    SELECT * FROM fetched_records SEMI JOIN complete_fetches USING (media_id, endpoint, start_date, end_date)
    WHERE date IS NOT NULL AND len(json_keys(record)) > 0
),
windows AS (
    SELECT DISTINCT media_id, account_id,
           try_cast(regexp_extract(content, '^\s*(\d{4}-\d\d-\d\d)\s*$', 1) AS DATE) AS last_ingested,
           coalesce(last_ingested + 1, DATE '2026-03-06') AS start_date, DATE '2026-05-08' AS end_date
    FROM tracked_media LEFT JOIN ingest_watermarks USING (account_id)
),
-- What any video and window gives if it is requested.
window_results AS (
    SELECT media_id, start_date, end_date,
           count(DISTINCT endpoint) FILTER (endpoint IN ('metadata', 'stats', 'events')) = 3 AS succeeded,
           count(record) FILTER (endpoint = 'events') AS events
    FROM complete_fetches LEFT JOIN fetched_records USING (media_id, endpoint, start_date, end_date)
    GROUP BY ALL
),
account_runs AS (
    SELECT account_id, start_date,
           CASE WHEN start_date > end_date THEN 'up_to_date' WHEN failed > 0 THEN 'failed'
                ELSE 'complete' END AS status,
           failed AS failed_videos, events AS events_fetched,
           if(status = 'complete', end_date, last_ingested) AS watermark
    FROM (
        SELECT account_id, last_ingested, start_date, end_date,
               count(*) FILTER (start_date <= end_date AND succeeded IS NOT TRUE) AS failed,
               coalesce(sum(events) FILTER (start_date <= end_date), 0)::BIGINT AS events
        FROM windows LEFT JOIN window_results USING (media_id, start_date, end_date) GROUP BY ALL
    )
)
