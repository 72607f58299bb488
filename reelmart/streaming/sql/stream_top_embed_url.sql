SELECT media_id, first(embed_url ORDER BY times DESC, embed_url NULLS LAST) AS embed_url,
       max(times) AS url_plays, sum(times)::BIGINT AS total_plays, count(*) AS distinct_urls
FROM (SELECT media_id, embed_url, count(*) AS times FROM plays WHERE media_id IS NOT NULL GROUP BY ALL)
GROUP BY media_id
