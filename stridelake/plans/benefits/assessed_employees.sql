-- The employees in the scheme, with all that the default policy derives for them.
SELECT e.*,
       m.name AS movement_means,
       CASE WHEN e.id_movement_means > 3 THEN income * (5::DOUBLE / 100) ELSE 0 END AS bonus,
       coalesce((e.id_movement_means = 3 AND km >= 15) OR (e.id_movement_means = 4 AND km >= 25), false) AS anomaly,
       (SELECT count(*) FROM activities a
        WHERE a.id_employee = e.id_employee AND a.start_date >= TIMESTAMP '2024-01-24') AS activity_count
FROM {{employee_commutes}} e
JOIN movement_means m ON m.id = e.id_movement_means
