WITH views AS (
    SELECT *, count(*) OVER (PARTITION BY media_id) AS audience
    FROM (SELECT DISTINCT visitor_key, media_id FROM plays WHERE visitor_key IS NOT NULL AND media_id IS NOT NULL)
)
SELECT a.media_id, (row_number() OVER (PARTITION BY a.media_id ORDER BY count(*) DESC, b.media_id))::INT AS rank,
       b.media_id AS other_media_id, count(*) AS shared_visitors,
       count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM views a JOIN views b ON a.visitor_key = b.visitor_key AND a.media_id != b.media_id
GROUP BY a.media_id, b.media_id, a.audience, b.audience QUALIFY rank <= 5
