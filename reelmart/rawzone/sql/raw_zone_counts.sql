SELECT dataset, count(file_path) AS files, count(file_path) - count(objects) AS corrupt_files,
       coalesce(sum(len(objects)), 0)::BIGINT AS records
FROM (VALUES ('metadata'), ('stats_by_date'), ('events')) AS datasets (dataset)
LEFT JOIN zone_files USING (dataset) GROUP BY ALL
