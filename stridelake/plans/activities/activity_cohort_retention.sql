WITH members AS (
    SELECT id_employee, date_trunc('month', min(start_date))::DATE AS cohort,
           count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM activities
    WHERE id_employee IS NOT NULL
    GROUP BY id_employee
)
SELECT cohort, date_diff('month', cohort, start_date::DATE)::INT AS months_since, cohort_size,
       count(DISTINCT id_employee) AS active, active / cohort_size AS retention
FROM members
JOIN activities USING (id_employee)
GROUP BY cohort, months_since, cohort_size
