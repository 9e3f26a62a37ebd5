WITH slots AS (
    SELECT id_employee, id_sport, unnest({{scheduled_sundays}}) + INTERVAL 8 HOUR AS start_date
    FROM employees
    WHERE id_sport > 0 AND id_sport IN (SELECT id FROM sports)
)
SELECT (SELECT coalesce(max(id), 0) FROM activities) + row_number() OVER (ORDER BY start_date, id_employee) AS id,
       id_employee, id_sport, if(id_sport IN (4, 5, 6), 10000, 0)::DOUBLE AS distance,
       start_date, start_date + INTERVAL 2 HOUR AS end_date, 'super' AS comment
FROM slots
ANTI JOIN activities USING (id_employee, start_date)
