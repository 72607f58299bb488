SELECT media_id, title, duration_secs, created_at, channel, embed_url
FROM videos LEFT JOIN (
    SELECT media_id, embed_url FROM plays GROUP BY media_id, embed_url
    QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY count(*) DESC, embed_url NULLS LAST) = 1
) USING (media_id)
