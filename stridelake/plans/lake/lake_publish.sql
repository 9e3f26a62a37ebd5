SELECT movement_means,
       name AS sport,
       count(*) AS lake_rows,
       count(DISTINCT id_employee) AS employee_count,
       count(DISTINCT id_employee) FILTER (extra_days > 0) AS employees_with_extra_days
FROM {{changes_to_lake}}
JOIN {{benefits_snapshot}} USING (id_employee)
GROUP BY ALL
