SELECT visitor_key AS visitor_id, ip AS ip_address, country, region, city,
       user_agent_details.browser, user_agent_details.platform, user_agent_details.mobile AS is_mobile,
       min(played_at) OVER (PARTITION BY visitor_key) AS first_seen_at,
       max(played_at) OVER (PARTITION BY visitor_key) AS last_seen_at
FROM plays WHERE visitor_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY visitor_key ORDER BY played_at DESC NULLS LAST, fetched_at DESC, event_key DESC) = 1
