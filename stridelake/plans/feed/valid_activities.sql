-- The elements of the responses that pass every rule.
SELECT id_employee, id_sport, distance, start_date, end_date, comment, request_id, pos
FROM {{reported_activities}}
WHERE request_id IN (SELECT request_id FROM {{feed_validation}} WHERE verdict = 'accepted')
