SELECT date_trunc('month', start_date)::DATE AS start_month,
       id_sport,
       sports.name AS sport,
       count(*) AS activity_count,
       count(DISTINCT id_employee) AS employee_count,
       coalesce(sum(distance) FILTER (distance > 0 AND isfinite(distance)), 0) / 1000 AS km,
       coalesce(sum(epoch_us(end_date) - epoch_us(start_date)) FILTER (end_date > start_date), 0) / 3600e6 AS hours
FROM activities
LEFT JOIN sports ON sports.id = id_sport
GROUP BY ALL
