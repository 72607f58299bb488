WITH fields AS (
    SELECT dataset, written_at, f.key AS field, f.value, f.type FROM zone_records, json_each(record) AS f
),
children AS (
    SELECT dataset, written_at, field || '.' || c.key, c.value, c.type
    FROM (SELECT dataset, written_at, field, value AS nested FROM fields WHERE type = 'OBJECT'),
         json_each(nested) AS c
)
SELECT dataset, field,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS records, min(written_at) AS first_written_at, max(written_at) AS last_written_at
FROM (FROM fields UNION ALL FROM children) GROUP BY ALL
