WITH elements AS MATERIALIZED {{reported_activities}},
counts AS (
    SELECT r.request_id,
           r.http_status,
           count(pos) AS elements,
           count(pos) FILTER (e.id_sport NOT BETWEEN 1 AND 15) AS sport_out_of_range,
           count(pos) FILTER (bad_date) AS bad_dates,
           count(pos) FILTER (missing_date) AS missing_dates,
           count(pos) FILTER (staff.id_employee IS NULL) AS unknown_employees,
           count(pos) FILTER (e.id_sport IS NOT NULL AND sports.id IS NULL) AS unknown_sports
    FROM feed_responses r
    LEFT JOIN elements e ON e.request_id = r.request_id
    LEFT JOIN employees staff ON staff.id_employee = e.id_employee
    LEFT JOIN sports ON sports.id = e.id_sport
    GROUP BY r.request_id, r.http_status
)
SELECT request_id,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN request_id NOT IN (SELECT request_id FROM {{readable_responses}}) THEN 'unreadable'
            WHEN elements = 0 THEN 'empty'
            WHEN sport_out_of_range + bad_dates + missing_dates + unknown_employees + unknown_sports > 0 THEN 'rejected'
            ELSE 'accepted' END AS verdict,
       * EXCLUDE (request_id, http_status)
FROM counts
