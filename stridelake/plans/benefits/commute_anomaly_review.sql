SELECT id_employee, id_bu, id_movement_means, km, km - if(id_movement_means = 3, 15, 25) AS excess_km, bonus,
       row_number() OVER (PARTITION BY id_bu ORDER BY round(excess_km * 1000) DESC, id_employee) AS unit_rank
FROM {{assessed_employees}}
WHERE anomaly
