WITH weeks AS (
    SELECT channel, week_start, sum(loads)::BIGINT AS loads, sum(plays)::BIGINT AS plays, sum(watch_hrs) AS watch_hrs
    FROM daily_stats JOIN videos USING (media_id) GROUP BY ALL
)
SELECT w.*, w.plays / nullif(w.loads, 0) AS play_rate,
       w.plays / nullif(sum(w.plays) OVER (PARTITION BY w.week_start), 0) AS play_share,
       (w.plays - b.plays) / nullif(b.plays, 0) AS plays_growth,
       sum(w.watch_hrs) OVER (PARTITION BY w.channel ORDER BY w.week_start) AS running_hrs
FROM weeks w LEFT JOIN weeks b ON b.channel = w.channel AND b.week_start = w.week_start - 7
