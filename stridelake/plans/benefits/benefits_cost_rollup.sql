WITH levels AS (
    SELECT CASE grouping(id_bu, id_movement_means) WHEN 0 THEN 'unit_mode' WHEN 1 THEN 'unit' ELSE 'all' END AS level,
           id_bu,
           id_movement_means,
           count(*) AS employee_count,
           count(*) FILTER (bonus > 0) AS with_bonus,
           count(*) FILTER (anomaly) AS anomalies,
           coalesce(sum(bonus), 0) AS bonus_total,
           coalesce(sum(bonus) FILTER (anomaly), 0) AS anomaly_bonus,
           5 * count(*) FILTER (activity_count >= 15) AS extra_days_total
    FROM {{assessed_employees}}
    GROUP BY ROLLUP (id_bu, id_movement_means)
    HAVING count(*) > 0
)
SELECT level, id_bu, id_movement_means, u.name AS unit, employee_count, with_bonus, anomalies, bonus_total,
       anomaly_bonus, extra_days_total
FROM levels
LEFT JOIN business_units u ON u.id = id_bu
