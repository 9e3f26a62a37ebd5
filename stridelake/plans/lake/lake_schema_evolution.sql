SELECT m.id, id_employee, name, distance, start_date, end_date, comment,
       CASE WHEN log_ts >= TIMESTAMP '2024-12-15' THEN elevation_m END AS elevation_m
FROM {{decoded_messages}} m
LEFT JOIN sports ON sports.id = m.id_sport
WHERE has_after
