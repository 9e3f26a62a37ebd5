SELECT id_employee, count(in_lake) AS lake_rows, count(in_benefits) AS benefits_rows, max(start_date) AS last_start,
       max(bonus) AS bonus, max(extra_days) AS extra_days
FROM (
    SELECT id_employee, true AS in_lake, start_date FROM {{changes_to_lake}}
    UNION ALL BY NAME
    SELECT id_employee, true AS in_benefits, bonus, extra_days FROM {{benefits_snapshot}}
)
GROUP BY id_employee
