WITH elements AS MATERIALIZED {{reported_activities}},
counterparts AS (
    SELECT * FROM activities QUALIFY row_number() OVER (PARTITION BY id_employee, start_date ORDER BY id) = 1
)
SELECT request_id, pos, id,
       e.id_sport IS DISTINCT FROM c.id_sport AS sport_differs,
       e.distance IS DISTINCT FROM c.distance AS distance_differs,
       e.end_date IS DISTINCT FROM c.end_date AS end_differs,
       e.comment IS DISTINCT FROM c.comment AS comment_differs
FROM elements e
JOIN counterparts c USING (id_employee, start_date)
WHERE sport_differs OR distance_differs OR end_differs OR comment_differs
