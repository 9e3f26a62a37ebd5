WITH RECURSIVE people AS (
    SELECT id_employee, birth_date,
           nullif(lower(trim(first_name, ' ')), '') AS first_name,
           nullif(lower(trim(last_name, ' ')), '') AS last_name,
           nullif(lower(trim(address, ' ')), '') AS address
    FROM employees
),
links AS (
    SELECT a.id_employee AS one, b.id_employee AS other
    FROM people a
    JOIN people b USING (first_name, birth_date)
    WHERE a.id_employee <> b.id_employee AND (a.last_name = b.last_name OR a.address = b.address)
),
reach AS (
    SELECT one, other FROM links
    UNION
    SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other
)
SELECT one AS id_employee, min(other) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY one
