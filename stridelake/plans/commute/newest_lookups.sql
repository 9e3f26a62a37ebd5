-- The outcome and point of every recorded address, by its newest reply.
SELECT address,
       CASE WHEN candidates IS NULL THEN 'failed'
            WHEN candidates[1].lat IS NOT NULL AND candidates[1].lng IS NOT NULL THEN 'found'
            ELSE 'not_found' END AS outcome,
       CASE WHEN outcome = 'found' THEN candidates[1].lat END AS lat,
       CASE WHEN outcome = 'found' THEN candidates[1].lng END AS lng
FROM geocode_replies
WHERE address IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY address ORDER BY call_id DESC) = 1
