WITH upserts AS MATERIALIZED (SELECT * FROM {{mutations}} WHERE NOT deleted)
SELECT n.log_partition, n.log_offset, n.id,
       o.id_employee AS old_employee, n.id_employee AS new_employee,
       o.start_date AS old_start, n.start_date AS new_start,
       if(new_start >= TIMESTAMP '2024-01-24', 1, 0) - if(old_start >= TIMESTAMP '2024-01-24', 1, 0) AS year_effect
FROM upserts n
JOIN upserts o ON o.id = n.id AND o.step = n.step - 1
WHERE old_employee IS DISTINCT FROM new_employee OR old_start IS DISTINCT FROM new_start
