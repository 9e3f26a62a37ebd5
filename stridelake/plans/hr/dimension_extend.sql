WITH kept AS (
    SELECT 'business_units' AS dimension, id, name FROM business_units
    UNION ALL SELECT 'movement_means', id, name FROM movement_means
    UNION ALL SELECT 'sports', id, name FROM sports
)
SELECT *, false AS is_new FROM kept
UNION ALL
SELECT dimension,
       (SELECT coalesce(max(id), 0) FROM kept WHERE kept.dimension = l.dimension)
           + row_number() OVER (PARTITION BY dimension ORDER BY first_row_no),
       name,
       true
FROM {{sheet_labels}} l
WHERE dimension <> 'contract_types'
  AND NOT EXISTS (SELECT 1 FROM kept WHERE kept.dimension = l.dimension AND kept.name IS NOT DISTINCT FROM l.name)
