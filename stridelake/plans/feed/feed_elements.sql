SELECT * EXCLUDE (missing_date, fetched_at)
FROM {{reported_activities}}
