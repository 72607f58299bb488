WITH writes AS (
    SELECT *, [record ->> 'event_key' FOR record IN objects] AS event_keys
    FROM document_writes WHERE dataset = 'events'
)
SELECT file_path, count(objects) AS writes_applied, count(*) - count(objects) AS writes_refused,
       coalesce(len(arg_max(objects, written_at)), 0) AS records,
       coalesce(list_unique(flatten(list(event_keys))) - list_unique(arg_max(event_keys, written_at)), 0)::BIGINT
           AS events_removed
FROM writes GROUP BY ALL
