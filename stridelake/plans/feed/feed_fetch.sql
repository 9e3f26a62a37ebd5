WITH recorded AS (
    SELECT *, fetched_at::DATE AS run_day,
           row_number() OVER (PARTITION BY id_employee, run_day ORDER BY request_id) AS attempt
    FROM feed_responses
),
requests AS (
    SELECT id_employee, unnest((SELECT list(DISTINCT run_day) FROM recorded)) AS run_day FROM employees
),
last_attempts AS (
    SELECT id_employee, run_day, if(http_status = 200, 1, 2) AS attempt
    FROM requests
    LEFT JOIN (FROM recorded WHERE attempt = 1) USING (id_employee, run_day)
)
SELECT id_employee, run_day, attempt::INT AS attempts, http_status, body,
       coalesce(http_status = 200, false) AS succeeded
FROM last_attempts
LEFT JOIN recorded USING (id_employee, run_day, attempt)
