SELECT id, id_employee, id_sport, distance, start_date, end_date, comment, count(*) OVER (PARTITION BY id) AS changes
FROM {{mutations}}
WHERE log_ts <= TIMESTAMP '2025-01-01'
QUALIFY step = max(step) OVER (PARTITION BY id) AND NOT deleted
