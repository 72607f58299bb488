WITH latest AS (
    SELECT visitor_key, country, user_agent_details.mobile AS is_mobile FROM plays
    QUALIFY row_number() OVER (
        PARTITION BY visitor_key ORDER BY played_at DESC NULLS LAST, fetched_at DESC, event_key DESC) = 1
)
SELECT channel, latest.country, is_mobile, count(*) AS plays, count(DISTINCT visitor_key) AS visitors,
       coalesce(sum(pct * duration_secs / 3600), 0) AS watch_hrs,
       count(*) / sum(count(*)) OVER (PARTITION BY channel) AS play_share
FROM channel_plays LEFT JOIN latest USING (visitor_key) GROUP BY channel, latest.country, is_mobile
