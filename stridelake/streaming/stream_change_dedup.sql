SELECT DISTINCT op, ts_ms, before_id, id, id_employee, id_sport, distance, start_date, end_date, comment
FROM {{change_decode}}
WHERE kind = 'change'
