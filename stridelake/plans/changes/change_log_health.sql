SELECT log_ts::DATE AS log_day,
       count(*) AS messages,
       count(*) FILTER (op = 'c') AS inserts,
       count(*) FILTER (op = 'r') AS snapshot_reads,
       count(*) FILTER (op = 'u') AS updates,
       count(*) FILTER (op = 'd') AS deletes,
       count(*) FILTER (kind = 'tombstone') AS tombstones,
       count(*) FILTER (kind = 'malformed') AS malformed,
       count(*) FILTER (kind = 'change' AND sighting > 1) AS repeats,
       max(epoch_us(log_ts) // 1000 - ts_ms) AS max_delay_ms
FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_value ORDER BY log_ts, log_partition, log_offset) AS sighting
    FROM {{decoded_messages}}
)
GROUP BY log_day
