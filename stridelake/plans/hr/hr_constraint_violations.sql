WITH judged AS (
    SELECT row_no, source_file, id_employee,
           id_employee IS NULL AS null_key,
           (SELECT count(*) FROM hr_sheet o WHERE o.id_employee = h.id_employee) > 1 AS repeated_key,
           (SELECT count(*) FROM sport_sheet s WHERE s.id_employee = h.id_employee) > 1 AS repeated_sport,
           EXISTS (SELECT 1 FROM employees e WHERE e.id_employee = h.id_employee) AS stored_key,
           bu IS NOT NULL AND NOT EXISTS (SELECT 1 FROM business_units u WHERE u.name = h.bu) AS unknown_unit,
           bad_birth_date, bad_hire_date
    FROM {{dated_hr_rows}} h
)
SELECT row_no, rule, source_file, id_employee
FROM judged
UNPIVOT (
    broken FOR rule IN (null_key, repeated_key, repeated_sport, stored_key, unknown_unit, bad_birth_date, bad_hire_date)
)
WHERE broken
