WITH settings AS (
    SELECT *, unnest([10, 15, 20, 25]) AS min_activities
    FROM (SELECT *, unnest([3, 5, 7]) AS income_percent FROM (SELECT unnest([2, 3]) AS bonus_above_id))
),
staff AS MATERIALIZED {{assessed_employees}}
SELECT *,
       (SELECT count(*) FROM staff WHERE id_movement_means > bonus_above_id) AS bonus_employees,
       (SELECT coalesce(sum(income), 0) FROM staff WHERE id_movement_means > bonus_above_id)
           * (income_percent / 100) AS bonus_total,
       (SELECT coalesce(sum(income), 0) FROM staff WHERE id_movement_means > bonus_above_id AND anomaly)
           * (income_percent / 100) AS anomaly_bonus,
       (SELECT 5 * count(*) FROM staff WHERE activity_count >= min_activities) AS extra_days_total
FROM settings
