-- The upserts and deletes of the log, numbered per id in the order in which they take effect.
WITH changes AS MATERIALIZED {{change_decode}}
SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms NULLS FIRST, log_offset, log_partition) AS step
FROM (
    SELECT id, id_employee, id_sport, distance, start_date, end_date, comment,
           false AS deleted, ts_ms, log_offset, log_partition, log_ts
    FROM changes WHERE id IS NOT NULL
    UNION ALL BY NAME
    SELECT before_id AS id, true AS deleted, ts_ms, log_offset, log_partition, log_ts
    FROM changes WHERE changes.id IS NULL AND op = 'd' AND before_id IS NOT NULL
)
