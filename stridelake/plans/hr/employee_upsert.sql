WITH labels AS MATERIALIZED (SELECT dimension, name, min(id) AS id FROM {{dimension_extend}} GROUP BY ALL),
winners AS (
    SELECT * FROM {{dated_hr_rows}}
    WHERE id_employee IS NOT NULL AND NOT bad_birth_date AND NOT bad_hire_date
    QUALIFY row_number() OVER (PARTITION BY id_employee ORDER BY row_no DESC) = 1
),
declared AS (
    SELECT id_employee, coalesce(l.id, 0) AS id_sport
    FROM sport_sheet
    LEFT JOIN labels l ON l.dimension = 'sports' AND l.name = sport
    QUALIFY row_number() OVER (PARTITION BY id_employee ORDER BY row_no DESC) = 1
),
exported AS (
    SELECT w.id_employee, w.last_name, w.first_name, w.birth_date, w.hire_date, w.income, w.vacation_days, w.address,
           b.id AS id_bu, m.id AS id_movement_means, e.id_contract_type, coalesce(d.id_sport, e.id_sport) AS id_sport
    FROM winners w
    JOIN labels b ON b.dimension = 'business_units' AND b.name IS NOT DISTINCT FROM w.bu
    JOIN labels m ON m.dimension = 'movement_means' AND m.name IS NOT DISTINCT FROM w.movement_means
    LEFT JOIN declared d ON d.id_employee = w.id_employee
    LEFT JOIN employees e ON e.id_employee = w.id_employee
)
SELECT *,
       CASE WHEN id_employee NOT IN (SELECT id_employee FROM employees) THEN 'inserted'
            WHEN id_employee IN (SELECT id_employee FROM (FROM exported INTERSECT FROM employees)) THEN 'unchanged'
            ELSE 'updated' END AS action
FROM exported
UNION ALL
SELECT *, 'absent' FROM employees ANTI JOIN exported USING (id_employee)
