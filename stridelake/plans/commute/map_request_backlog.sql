WITH addresses AS (
    SELECT address, count(DISTINCT id_employee) AS people
    FROM (SELECT address, id_employee FROM employees UNION ALL SELECT address, id_employee FROM hr_sheet)
    WHERE address IS NOT NULL
    GROUP BY address
)
SELECT a.address,
       CASE WHEN l.outcome = 'found' THEN 'route' ELSE 'geocode' END AS need,
       coalesce(CASE WHEN l.outcome = 'found' THEN r.outcome ELSE l.outcome END, 'no_reply') AS reason,
       people
FROM addresses a
LEFT JOIN {{newest_lookups}} l ON l.address = a.address
LEFT JOIN {{newest_routes}} r ON r.lat = l.lat AND r.lng = l.lng
WHERE reason IN ('no_reply', 'failed')
