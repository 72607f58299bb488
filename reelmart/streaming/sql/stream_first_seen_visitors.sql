SELECT visitor_key AS visitor_id, played_at AS first_seen_at, media_id AS first_media_id, embed_url AS first_url,
       country, user_agent_details.mobile AS is_mobile,
       max(played_at) OVER (PARTITION BY visitor_key) AS last_seen_at
FROM plays WHERE played_at IS NOT NULL AND visitor_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY visitor_key ORDER BY played_at, fetched_at, event_key) = 1
