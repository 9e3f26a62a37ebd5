WITH scores AS (
    SELECT a.id_sport, s.name AS sport, id_employee, first_name, last_name,
           count(DISTINCT start_date::DATE) AS active_days, count(*) AS activity_count
    FROM activities a
    JOIN employees USING (id_employee)
    JOIN sports s ON s.id = a.id_sport
    WHERE start_date >= TIMESTAMP '2024-01-24'
    GROUP BY ALL
)
SELECT id_sport,
       (row_number() OVER (PARTITION BY id_sport ORDER BY active_days DESC, activity_count DESC, id_employee))::INT
           AS place,
       * EXCLUDE (id_sport)
FROM scores
QUALIFY place <= 10
