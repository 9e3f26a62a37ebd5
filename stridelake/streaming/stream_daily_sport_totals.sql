SELECT start_date::DATE AS start_day, id_sport, count(*) AS activity_count,
       coalesce(sum(distance) FILTER (distance > 0 AND isfinite(distance)), 0) / 1000 AS km
FROM {{deciding_mutations}}
WHERE NOT deleted AND start_date IS NOT NULL
GROUP BY ALL
