WITH ids AS (
    SELECT id_employee FROM hr_sheet UNION SELECT id_employee FROM sport_sheet UNION SELECT id_employee FROM employees
),
counted AS (
    SELECT id_employee,
           (SELECT count(*) FROM hr_sheet h WHERE h.id_employee = ids.id_employee) AS hr_rows,
           (SELECT count(DISTINCT source_file) FROM hr_sheet h WHERE h.id_employee = ids.id_employee) AS hr_files,
           (SELECT count(*) FROM sport_sheet s WHERE s.id_employee = ids.id_employee) AS sport_rows,
           id_employee IN (SELECT id_employee FROM employees) AS stored
    FROM ids
    WHERE id_employee IS NOT NULL
)
SELECT * FROM counted WHERE NOT (stored AND hr_rows = 1 AND sport_rows = 1)
