SELECT channels, count(*) AS visitors, sum(own_plays)::BIGINT AS plays,
       count(*) / sum(count(*)) OVER () AS visitor_share
FROM (
    SELECT string_agg(DISTINCT channel, '+' ORDER BY channel) AS channels, count(*) AS own_plays
    FROM channel_plays WHERE visitor_key IS NOT NULL GROUP BY visitor_key
)
GROUP BY channels
