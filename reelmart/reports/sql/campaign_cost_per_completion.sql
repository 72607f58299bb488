WITH tagged AS (
    SELECT *, split(regexp_extract(split_part(embed_url, '#', 1), '(?s)\?(.*)', 1), '&') AS items,
           [item[14:] FOR item IN items IF starts_with(item, 'utm_campaign=')][1] AS tag
    FROM latest_plays JOIN (SELECT DISTINCT * FROM tracked_media) USING (media_id)
), entries AS (
    SELECT account_id, tag, NULL AS spend_cents, event_key, pct FROM tagged
    UNION ALL
    SELECT account_id, campaign, spend_cents, NULL, NULL FROM ad_spend
    QUALIFY row_number() OVER (PARTITION BY account_id, channel, campaign, date ORDER BY fetched_at DESC) = 1
), decoded AS (
    SELECT *, CASE WHEN regexp_full_match(tag, '([^%]|%[0-9A-Fa-f]{2})*')
                   THEN try(url_decode(replace(tag, '+', ' '))) END AS plain
    FROM entries
)
SELECT account_id, coalesce(nullif(lower(trim(coalesce(plain, tag), ' ')), ''), '(none)') AS campaign,
       sum(spend_cents) / 100 AS spend, count(event_key) AS plays, count(*) FILTER (pct >= 0.95) AS completions,
       spend / nullif(plays, 0) AS cost_per_play, spend / nullif(completions, 0) AS cost_per_completion
FROM decoded GROUP BY 1, 2
