-- The first three take the place of the given tables of those names.
WITH employees AS MATERIALIZED {{hr_load}},
activities AS MATERIALIZED {{hr_bootstrap}},
movement_means AS (SELECT id, name FROM {{dimension_build}} WHERE dimension = 'movement_means'),
lake AS (
    SELECT id_employee, count(*) AS lake_rows, min(name) AS sport
    FROM activities
    JOIN {{dimension_build}} labels ON dimension = 'sports' AND labels.id = id_sport
    GROUP BY id_employee
)
SELECT b.*, coalesce(lake_rows, 0) AS lake_rows, sport
FROM {{benefits_snapshot}} b
LEFT JOIN lake USING (id_employee)
