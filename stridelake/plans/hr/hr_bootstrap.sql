WITH slots AS (
    SELECT id_employee, id_sport, row_no, unnest({{scheduled_sundays}}) AS day
    FROM {{hr_load}}
    JOIN hr_sheet USING (id_employee)
    WHERE id_sport > 0
)
SELECT row_number() OVER (ORDER BY day, row_no) AS id, id_employee, id_sport,
       if(id_sport IN (4, 5, 6), 10000, 0)::DOUBLE AS distance,
       day + INTERVAL 8 HOUR AS start_date, day + INTERVAL 10 HOUR AS end_date, 'super' AS comment
FROM slots
