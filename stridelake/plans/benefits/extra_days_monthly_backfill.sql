WITH months AS (
    SELECT id_employee, unnest(generate_series(DATE '2024-02-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS as_of
    FROM employees
)
SELECT m.id_employee, as_of, count(a.id) AS activity_count, if(count(a.id) >= 15, 5, 0)::BIGINT AS extra_days
FROM months m
LEFT JOIN activities a
       ON a.id_employee = m.id_employee AND a.start_date >= as_of - INTERVAL 1 YEAR AND a.start_date < as_of
GROUP BY m.id_employee, as_of
