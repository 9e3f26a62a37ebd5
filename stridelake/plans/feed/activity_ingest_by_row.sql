WITH elements AS MATERIALIZED {{valid_activities}},
unknown AS (
    SELECT * FROM elements ANTI JOIN activities USING (id_employee, start_date)
    QUALIFY row_number() OVER (PARTITION BY id_employee, start_date ORDER BY request_id, pos) = 1
)
SELECT (SELECT coalesce(max(id), 0) FROM activities) + row_number() OVER (ORDER BY request_id, pos) AS id, *
FROM unknown
