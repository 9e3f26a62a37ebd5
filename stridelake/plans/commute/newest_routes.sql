-- The outcome and length of the route to every recorded point, by its newest reply.
WITH asked AS (
    SELECT call_id, elements, unnest(destinations, recursive := true), unnest(range(1, len(destinations) + 1)) AS i
    FROM route_replies
)
SELECT lat, lng,
       CASE WHEN elements IS NULL OR len(elements) < i THEN 'failed'
            WHEN elements[i].status = 'OK' AND elements[i].distance_m IS NOT NULL THEN 'ok'
            ELSE 'no_route' END AS outcome,
       CASE WHEN outcome = 'ok' THEN elements[i].distance_m / 1000 END AS km
FROM asked
QUALIFY row_number() OVER (PARTITION BY lat, lng ORDER BY call_id DESC, i DESC) = 1
