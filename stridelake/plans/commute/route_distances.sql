SELECT e.lat, e.lng, count(*) AS residents, coalesce(r.outcome, 'no_reply') AS outcome, r.km
FROM {{employee_commutes}} e
LEFT JOIN {{newest_routes}} r ON r.lat = e.lat AND r.lng = e.lng
WHERE e.lat IS NOT NULL
GROUP BY ALL
