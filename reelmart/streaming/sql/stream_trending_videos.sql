WITH windowed AS (
    SELECT to_timestamp((floor(epoch(played_at) / 21600) - back) * 21600) AS window_start, media_id
    FROM plays, range(4) AS steps (back) WHERE played_at IS NOT NULL AND media_id IS NOT NULL
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, media_id))::INT AS rank,
       media_id, count(*) AS plays, count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS play_share
FROM windowed GROUP BY window_start, media_id QUALIFY rank <= 5
