WITH measured AS (
    SELECT *, epoch_us(end_date) - epoch_us(start_date) AS micros FROM activities
),
medians AS (
    SELECT id_sport,
           quantile_disc(micros, 0.5) FILTER (micros > 0) AS usual_micros,
           quantile_disc(distance, 0.5) FILTER (distance > 0 AND isfinite(distance)) AS usual_distance
    FROM measured
    GROUP BY id_sport
),
judged AS (
    SELECT id, id_employee,
           micros <= 0 AS no_duration,
           start_date > TIMESTAMP '2025-01-24' AS future,
           distance < 0 OR NOT isfinite(distance) AS bad_distance,
           micros > 10 * usual_micros AS too_long,
           isfinite(distance) AND distance > 10 * usual_distance AS too_far
    FROM measured
    LEFT JOIN medians USING (id_sport)
)
SELECT id, finding, id_employee
FROM judged UNPIVOT (found FOR finding IN (no_duration, future, bad_distance, too_long, too_far))
WHERE found
