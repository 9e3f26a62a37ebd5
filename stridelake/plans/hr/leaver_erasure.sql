WITH lake AS MATERIALIZED {{changes_to_lake}}
SELECT id_employee,
       (SELECT count(*) FROM activities a WHERE a.id_employee = e.id_employee) AS activities_removed,
       (SELECT count(*) FROM lake WHERE lake.id_employee = e.id_employee) AS lake_rows_removed,
       0::BIGINT AS rows_left
FROM employees e
ANTI JOIN hr_sheet USING (id_employee)
