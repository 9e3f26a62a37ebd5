WITH earlier AS {{benefits_snapshot}},
merged AS MATERIALIZED {{employee_upsert}},
modes AS MATERIALIZED (SELECT id, name FROM {{dimension_extend}} WHERE dimension = 'movement_means'),
later AS (
    WITH employees AS (SELECT * FROM merged), movement_means AS (SELECT * FROM modes)
    SELECT * FROM {{benefits_snapshot}}
)
SELECT later.id_employee,
       if(earlier.id_employee IS NULL, 'added', 'changed') AS change,
       earlier.bonus AS old_bonus,
       later.bonus AS new_bonus,
       earlier.movement_means_anomaly AS old_anomaly,
       later.movement_means_anomaly AS new_anomaly
FROM later
LEFT JOIN earlier ON earlier.id_employee = later.id_employee
WHERE change = 'added' OR old_bonus IS DISTINCT FROM new_bonus OR old_anomaly <> new_anomaly
