WITH labels AS MATERIALIZED {{dimension_build}},
candidates AS (
    SELECT h.*, b.id AS id_bu, m.id AS id_movement_means, c.id AS id_contract_type,
           CASE WHEN s.row_no IS NOT NULL THEN coalesce(p.id, 0) END AS id_sport,
           bad_birth_date OR bad_hire_date OR h.id_employee IS NULL
               OR count(*) OVER (PARTITION BY h.id_employee) > 1 AS faulty
    FROM {{dated_hr_rows}} h
    JOIN labels b ON b.dimension = 'business_units' AND b.name IS NOT DISTINCT FROM h.bu
    JOIN labels m ON m.dimension = 'movement_means' AND m.name IS NOT DISTINCT FROM h.movement_means
    JOIN labels c ON c.dimension = 'contract_types' AND c.name IS NOT DISTINCT FROM h.contract_type
    LEFT JOIN sport_sheet s ON s.id_employee = h.id_employee
    LEFT JOIN labels p ON p.dimension = 'sports' AND p.name = s.sport
)
SELECT id_employee, last_name, first_name, birth_date, hire_date, income, vacation_days, address, id_bu,
       id_movement_means, id_contract_type, id_sport
FROM candidates
WHERE source_file NOT IN (SELECT source_file FROM candidates WHERE faulty)
