SELECT id_employee, km, straight_km,
       CASE WHEN km < straight_km - 1 THEN 'too_short' WHEN km > 3 * straight_km + 1 THEN 'too_long' END AS finding
FROM {{employee_commutes}}
WHERE finding IS NOT NULL
