-- Every employee with the home point, the driving distance and the straight line, where known.
SELECT e.*, l.lat, l.lng, r.km,
       CASE WHEN isfinite(l.lat) AND isfinite(l.lng) THEN 2 * 6371 * asin(sqrt(
           pow(sin(radians(l.lat - 46.5) / 2), 2)
           + cos(radians(46.5)) * cos(radians(l.lat)) * pow(sin(radians(l.lng - 2.5) / 2), 2)
       )) END AS straight_km
FROM employees e
LEFT JOIN {{newest_lookups}} l ON l.address = e.address
LEFT JOIN {{newest_routes}} r ON r.lat = l.lat AND r.lng = l.lng
