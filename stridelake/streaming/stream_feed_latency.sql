WITH elements AS MATERIALIZED {{reported_activities}}
SELECT request_id, pos, log_partition, log_offset, id, (epoch_us(log_ts) - epoch_us(fetched_at)) / 1e6 AS latency_s
FROM elements
JOIN {{change_decode}} USING (id_employee, start_date)
WHERE op = 'c' AND log_ts BETWEEN fetched_at AND fetched_at + INTERVAL 1 HOUR
