WITH employee_days AS (
    SELECT id_employee, unnest(generate_series(DATE '2024-01-01', DATE '2025-01-24', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT id_employee FROM activities)
),
eligible AS (
    SELECT d.id_employee, day, day - (row_number() OVER (PARTITION BY d.id_employee ORDER BY day))::INT AS run
    FROM employee_days d
    JOIN activities a
      ON a.id_employee = d.id_employee AND a.start_date >= day - INTERVAL 1 YEAR AND a.start_date < day
    GROUP BY d.id_employee, day
    HAVING count(*) >= 15
)
SELECT id_employee, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days
FROM eligible
GROUP BY id_employee, run
