SELECT id_employee, last_name, first_name, movement_means, km AS home_office_distance_km, bonus,
       anomaly AS movement_means_anomaly, if(activity_count >= 15, 5, 0)::BIGINT AS extra_days
FROM {{assessed_employees}}
