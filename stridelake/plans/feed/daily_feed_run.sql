WITH landed AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY run_day, id_employee) AS request_id, id_employee,
           run_day::TIMESTAMP AS fetched_at, http_status, body
    FROM {{feed_fetch}}
)
SELECT * EXCLUDE (request_id, pos)
FROM (WITH feed_responses AS (SELECT * FROM landed) SELECT * FROM {{activity_ingest}})
