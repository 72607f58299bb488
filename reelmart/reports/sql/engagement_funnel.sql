WITH totals AS (
    SELECT media_id, sum(loads)::BIGINT AS loads, sum(plays)::BIGINT AS plays FROM daily_stats GROUP BY ALL
),
counted AS (SELECT media_id, pct FROM latest_plays SEMI JOIN dated_stats USING (media_id, day))
SELECT media_id, loads, plays, count(pct) AS started,
       count(*) FILTER (pct >= 0.25) AS reached_25, count(*) FILTER (pct >= 0.5) AS reached_50,
       count(*) FILTER (pct >= 0.75) AS reached_75, count(*) FILTER (pct >= 0.95) AS completed,
       completed / nullif(loads, 0) AS completions_per_load
FROM totals LEFT JOIN counted USING (media_id) GROUP BY media_id, loads, plays
