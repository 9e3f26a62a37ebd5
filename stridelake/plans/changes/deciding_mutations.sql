-- The last upsert or delete of each id.
SELECT id, id_employee, id_sport, distance, start_date, end_date, comment, deleted, ts_ms
FROM {{mutations}}
QUALIFY step = max(step) OVER (PARTITION BY id)
