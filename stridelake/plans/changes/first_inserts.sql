-- The first insert of each id to arrive.
SELECT *
FROM {{change_decode}}
WHERE op = 'c' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_ts, log_partition, log_offset) = 1
