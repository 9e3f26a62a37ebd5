SELECT id_employee,
       count(*) AS activity_count,
       list(start_date ORDER BY start_date DESC)[15] AS deciding_start,
       deciding_start + INTERVAL 1 YEAR AS holds_until,
       holds_until < TIMESTAMP '2025-01-24' + INTERVAL 30 DAY AS at_risk
FROM activities
WHERE start_date >= TIMESTAMP '2024-01-24' AND id_employee IN (SELECT id_employee FROM employees)
GROUP BY id_employee
HAVING count(*) >= 15
