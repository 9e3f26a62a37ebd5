WITH compared AS (
    SELECT coalesce(a.id, d.id) AS id,
           concat_ws(',',
               if(a.id_employee IS DISTINCT FROM d.id_employee, 'id_employee', NULL),
               if(a.id_sport IS DISTINCT FROM d.id_sport, 'id_sport', NULL),
               if(a.distance IS DISTINCT FROM d.distance, 'distance', NULL),
               if(a.start_date IS DISTINCT FROM d.start_date, 'start_date', NULL),
               if(a.end_date IS DISTINCT FROM d.end_date, 'end_date', NULL),
               if(a.comment IS DISTINCT FROM d.comment, 'comment', NULL)
           ) AS unequal,
           CASE WHEN d.id IS NULL THEN 'unlogged'
                WHEN d.deleted THEN if(a.id IS NULL, NULL, 'undeleted')
                WHEN a.id IS NULL THEN 'missing'
                WHEN unequal <> '' THEN 'different' END AS status
    FROM activities a
    FULL JOIN {{deciding_mutations}} d ON d.id = a.id
)
SELECT id, status, if(status = 'different', unequal, NULL) AS fields FROM compared WHERE status IS NOT NULL
