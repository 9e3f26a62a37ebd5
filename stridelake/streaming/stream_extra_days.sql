SELECT e.id_employee, count(a.id) AS activity_count, if(count(a.id) >= 15, 5, 0)::BIGINT AS extra_days
FROM employees e
LEFT JOIN {{activities_merge_changes}} a ON a.id_employee = e.id_employee AND a.start_date >= TIMESTAMP '2024-01-24'
GROUP BY e.id_employee
