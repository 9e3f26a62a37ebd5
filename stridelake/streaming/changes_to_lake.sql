SELECT m.id, id_employee, name, distance, start_date, end_date, comment
FROM {{decoded_messages}} m
LEFT JOIN sports ON sports.id = m.id_sport
