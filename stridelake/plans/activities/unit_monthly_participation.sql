WITH staff_months AS (
    SELECT *, unnest((
        SELECT generate_series(date_trunc('month', min(start_date)), max(start_date), INTERVAL 1 MONTH) FROM activities
    ))::DATE AS start_month
    FROM employees
),
marked AS (
    SELECT id_bu, start_month,
           hire_date IS NULL OR hire_date <= last_day(start_month) AS hired,
           EXISTS (SELECT 1 FROM activities a
                   WHERE a.id_employee = s.id_employee AND date_trunc('month', a.start_date) = start_month) AS exercised
    FROM staff_months s
)
SELECT id_bu, start_month, u.name AS unit, count(*) FILTER (hired) AS staff,
       count(*) FILTER (hired AND exercised) AS active, active / nullif(staff, 0) AS participation
FROM marked
LEFT JOIN business_units u ON u.id = id_bu
GROUP BY id_bu, start_month, u.name
