SELECT media_id, mark::INT AS mark, count(*) FILTER (pct >= mark / 100) AS reached,
       reached / count(*) AS retention, count(*) FILTER (pct >= (mark - 5) / 100) - reached AS dropped,
       mark / 100 * duration_secs AS position_secs
FROM channel_plays, range(0, 101, 5) AS marks (mark)
WHERE media_id IS NOT NULL AND pct IS NOT NULL GROUP BY media_id, mark, duration_secs
