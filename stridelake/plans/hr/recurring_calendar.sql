WITH days AS (
    SELECT *,
           unnest(generate_series(date_trunc('month', anchor) - INTERVAL 11 MONTH, anchor, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT id_employee, max(start_date)::DATE AS anchor FROM activities WHERE id_employee IS NOT NULL GROUP BY 1)
)
SELECT d.id_employee, day AS slot_date, anchor, count(a.id) AS activity_count
FROM days d
LEFT JOIN activities a ON a.id_employee = d.id_employee AND a.start_date::DATE = day
WHERE isodow(day) = 7 AND (abs(dayofmonth(day) - 5) <= 3 OR abs(dayofmonth(day) - 20) <= 3)
GROUP BY ALL
