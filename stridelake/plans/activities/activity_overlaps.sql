WITH marked AS (
    SELECT *,
           coalesce(start_date >= max(end_date) OVER (
               PARTITION BY id_employee ORDER BY start_date, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), true) AS opens
    FROM activities
    WHERE id_employee IS NOT NULL AND end_date > start_date
)
SELECT id_employee, min(start_date) AS block_start, max(end_date) AS block_end, count(*) AS activity_count,
       min(id) AS first_id, count(DISTINCT id_sport) AS sport_count
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY id_employee ORDER BY start_date, id) AS block FROM marked)
GROUP BY id_employee, block
HAVING count(*) > 1
