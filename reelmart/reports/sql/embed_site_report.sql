WITH located AS (
    SELECT *, regexp_extract(embed_url, '^[^?#]*') AS page,
           coalesce(nullif(lower(regexp_extract(embed_url, '(?i)^https?://([^/:?#]*)', 1)), ''), '(none)') AS host
    FROM plays
)
SELECT host, count(*) AS plays, count(DISTINCT visitor_key) AS visitors, count(DISTINCT media_id) AS videos,
       count(DISTINCT page) AS pages, first(page ORDER BY page_plays DESC, page) AS top_page,
       max(page_plays) AS top_page_plays
FROM (SELECT *, count(page) OVER (PARTITION BY host, page) AS page_plays FROM located) GROUP BY host
