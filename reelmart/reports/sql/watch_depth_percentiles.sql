SELECT media_id, count(*) AS plays, avg(pct) AS mean_percent, count(*) FILTER (pct = 0) / count(*) AS zero_share,
       quantile_cont(pct, 0.25) AS p25, quantile_cont(pct, 0.5) AS p50,
       quantile_cont(pct, 0.75) AS p75, quantile_cont(pct, 0.9) AS p90
FROM plays WHERE media_id IS NOT NULL AND pct IS NOT NULL GROUP BY ALL
