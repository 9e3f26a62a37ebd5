WITH RECURSIVE records AS (
    SELECT DISTINCT id_employee, id_sport, start_date, end_date
    FROM activities
    WHERE NOT (isodow(start_date) = 7 AND start_date::TIME = TIME '08:00' AND end_date = start_date + INTERVAL 2 HOUR)
),
links AS (
    SELECT DISTINCT a.id_employee AS one, b.id_employee AS other
    FROM records a
    JOIN records b USING (id_sport, start_date, end_date)
    WHERE a.id_employee <> b.id_employee
),
reach AS (
    SELECT one, other FROM links
    UNION
    SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other
)
SELECT one AS id_employee, min(other) AS group_id, count(*) AS group_size
FROM reach
GROUP BY one
