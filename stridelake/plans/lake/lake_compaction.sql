SELECT DISTINCT *, strftime(make_timestamp(start_date), '%Y-%m') AS start_month
FROM {{changes_to_lake}}
WHERE coalesce(id, id_employee, distance, start_date, end_date) IS NOT NULL OR coalesce(name, comment) IS NOT NULL
