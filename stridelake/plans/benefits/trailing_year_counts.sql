SELECT e.id_employee, count(a.id) AS activity_count, greatest(15 - count(a.id), 0) AS still_needed,
       max(a.start_date) AS last_start
FROM employees e
LEFT JOIN activities a ON a.id_employee = e.id_employee AND a.start_date >= TIMESTAMP '2024-01-24'
GROUP BY e.id_employee
