WITH taken AS MATERIALIZED {{activity_ingest}}
SELECT request_id, pos, id_employee, start_date, 'doubled' AS error
FROM taken
QUALIFY row_number() OVER (PARTITION BY id_employee, start_date ORDER BY request_id, pos) > 1
     OR EXISTS (SELECT 1 FROM activities a WHERE a.id_employee = taken.id_employee AND a.start_date = taken.start_date)
UNION ALL
SELECT request_id, pos, id_employee, start_date, 'lost'
FROM {{activity_ingest_by_row}}
ANTI JOIN taken USING (id_employee, start_date)
