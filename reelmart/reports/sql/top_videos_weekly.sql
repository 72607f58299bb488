WITH ranked AS (
    SELECT channel, week_start,
           (row_number() OVER (PARTITION BY channel, week_start ORDER BY sum(plays) DESC, media_id))::INT AS rank,
           media_id, title, sum(plays)::BIGINT AS plays, sum(watch_hrs) AS watch_hrs
    FROM daily_stats JOIN videos USING (media_id) GROUP BY channel, week_start, media_id, title
)
SELECT w.*, b.rank AS previous_rank
FROM ranked w LEFT JOIN ranked b ON b.media_id = w.media_id AND b.week_start = w.week_start - 7
WHERE w.rank <= 10
