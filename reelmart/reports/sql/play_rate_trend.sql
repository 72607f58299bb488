SELECT media_id, date, loads, plays, plays / nullif(loads, 0) AS play_rate,
       sum(plays) OVER this_week / nullif(sum(loads) OVER this_week, 0) AS rate_7d,
       sum(plays) OVER last_week / nullif(sum(loads) OVER last_week, 0) AS prior_rate_7d
FROM daily_stats
WINDOW this_week AS (PARTITION BY media_id ORDER BY date RANGE INTERVAL 6 DAY PRECEDING),
       last_week AS (PARTITION BY media_id ORDER BY date
                     RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING)
