WITH merged AS MATERIALIZED {{activities_merge_changes}}
SELECT rule, column_name, value, count(*) AS row_count
FROM (
    SELECT 'null_value' AS rule, 'start_date' AS column_name, NULL::BIGINT AS value FROM merged WHERE start_date IS NULL
    UNION ALL
    SELECT 'null_value', 'end_date', NULL FROM merged WHERE end_date IS NULL
    UNION ALL
    SELECT 'unknown_parent', 'id_employee', id_employee
    FROM merged WHERE id_employee IS NOT NULL AND id_employee NOT IN (SELECT id_employee FROM employees)
    UNION ALL
    SELECT 'unknown_parent', 'id_sport', id_sport
    FROM merged WHERE id_sport IS NOT NULL AND id_sport NOT IN (SELECT id FROM sports)
)
GROUP BY ALL
