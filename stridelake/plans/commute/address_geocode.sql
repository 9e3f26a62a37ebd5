WITH asked AS (
    SELECT address FROM employees WHERE address IS NOT NULL
    UNION
    SELECT '1 esplanade Orvelane, 99000 Valcendrane'
)
SELECT address, coalesce(outcome, 'no_reply') AS outcome, lat, lng,
       (SELECT count(*) FROM employees e WHERE e.address = asked.address) AS residents
FROM asked
LEFT JOIN {{newest_lookups}} USING (address)
