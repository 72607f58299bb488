SELECT * EXCLUDE (fetched_at) FROM event_rows
