WITH totals AS (
    SELECT trim(regexp_replace(lower(title), '(facebook|youtube| )+', ' ', 'g'), ' ') AS creative, channel,
           sum(load_count)::BIGINT AS loads, sum(play_count)::BIGINT AS plays
    FROM dated_stats JOIN videos USING (media_id) WHERE play_count BETWEEN 0 AND load_count
    GROUP BY ALL HAVING loads > 0
)
SELECT * EXCLUDE (p),
       (facebook_plays / facebook_loads - youtube_plays / youtube_loads)
           / nullif(sqrt(p * (1 - p) * (1 / facebook_loads + 1 / youtube_loads)), 0) AS z_score
FROM (
    SELECT creative, f.loads AS facebook_loads, f.plays AS facebook_plays,
           y.loads AS youtube_loads, y.plays AS youtube_plays, (f.plays + y.plays) / (f.loads + y.loads) AS p
    FROM totals f JOIN totals y USING (creative) WHERE f.channel = 'Facebook' AND y.channel = 'YouTube'
)
