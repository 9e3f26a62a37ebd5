SELECT id_employee,
       count(*) AS counted,
       count(*) FILTER (start_date > TIMESTAMP '2025-01-24') AS future,
       count(DISTINCT start_date) FILTER (start_date <= TIMESTAMP '2025-01-24' AND end_date > start_date) AS sound
FROM activities
WHERE start_date >= TIMESTAMP '2024-01-24' AND id_employee IN (SELECT id_employee FROM employees)
GROUP BY id_employee
HAVING counted >= 15 AND sound < 15
