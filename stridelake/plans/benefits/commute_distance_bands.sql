SELECT (floor(km / 5) * 5)::BIGINT AS band_km,
       id_movement_means,
       count(*) AS employee_count,
       count(*) / sum(count(*)) OVER (PARTITION BY band_km) AS share,
       coalesce(sum(income) FILTER (id_movement_means <= 3 AND km < 25), 0) * (5::DOUBLE / 100) AS switch_bonus
FROM {{assessed_employees}}
GROUP BY band_km, id_movement_means
