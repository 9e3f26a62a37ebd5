WITH added AS MATERIALIZED {{activity_ingest}},
earlier AS {{benefits_snapshot}},
enlarged AS (SELECT * FROM activities UNION ALL BY NAME SELECT * FROM added),
later AS (WITH activities AS (SELECT * FROM enlarged) SELECT * FROM {{benefits_snapshot}})
SELECT later.*,
       (SELECT count(*) FROM added WHERE added.id_employee = later.id_employee) AS new_activities,
       earlier.extra_days AS previous_extra_days
FROM later
JOIN earlier USING (id_employee)
