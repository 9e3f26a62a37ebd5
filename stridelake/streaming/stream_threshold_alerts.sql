SELECT id_employee, activity_count AS stored_count, id, log_ts
FROM {{first_inserts}}
JOIN {{trailing_year_counts}} USING (id_employee)
WHERE id NOT IN (SELECT id FROM activities) AND start_date >= TIMESTAMP '2024-01-24'
QUALIFY stored_count + row_number() OVER (PARTITION BY id_employee ORDER BY log_ts, log_partition, log_offset) = 15
