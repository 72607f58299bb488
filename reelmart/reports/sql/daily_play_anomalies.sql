SELECT *, (plays - baseline_mean) / baseline_sd AS z_score, if(z_score > 0, 'spike', 'drop') AS direction
FROM (
    SELECT d.media_id, d.date, d.plays, avg(b.plays) AS baseline_mean, stddev_samp(b.plays) AS baseline_sd
    FROM daily_stats d JOIN daily_stats b ON b.media_id = d.media_id AND d.date - b.date BETWEEN 1 AND 14
    GROUP BY ALL HAVING count(*) >= 7 AND count(DISTINCT b.plays) > 1
)
WHERE round(abs(z_score), 6) > 3
