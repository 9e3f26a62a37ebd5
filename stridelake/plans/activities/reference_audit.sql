SELECT 'activities' AS table_name, id AS row_id, 'id_employee' AS column_name, id_employee AS missing_id
FROM activities WHERE id_employee IS NOT NULL AND id_employee NOT IN (SELECT id_employee FROM employees)
UNION ALL
SELECT 'activities', id, 'id_sport', id_sport
FROM activities WHERE id_sport IS NOT NULL AND id_sport NOT IN (SELECT id FROM sports)
UNION ALL
SELECT 'employees', id_employee, 'id_sport', id_sport
FROM employees WHERE id_sport <> 0 AND id_sport NOT IN (SELECT id FROM sports)
UNION ALL
SELECT 'employees', id_employee, 'id_bu', id_bu
FROM employees WHERE id_bu IS NOT NULL AND id_bu NOT IN (SELECT id FROM business_units)
UNION ALL
SELECT 'employees', id_employee, 'id_movement_means', id_movement_means
FROM employees WHERE id_movement_means IS NOT NULL AND id_movement_means NOT IN (SELECT id FROM movement_means)
