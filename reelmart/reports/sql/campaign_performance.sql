WITH tagged AS (
    SELECT *, split(regexp_extract(split_part(embed_url, '#', 1), '(?s)\?(.*)', 1), '&') AS items,
           [item[12:] FOR item IN items IF starts_with(item, 'utm_source=')][1] AS source,
           [item[14:] FOR item IN items IF starts_with(item, 'utm_campaign=')][1] AS campaign
    FROM plays
)
SELECT coalesce(nullif(lower(source), ''), '(none)') AS utm_source,
       coalesce(nullif(lower(campaign), ''), '(none)') AS utm_campaign,
       count(*) AS plays, count(DISTINCT visitor_key) AS visitors, count(DISTINCT media_id) AS videos,
       avg(pct) AS avg_percent, count(*) FILTER (pct >= 0.95) AS completions
FROM tagged GROUP BY ALL
