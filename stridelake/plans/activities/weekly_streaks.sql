WITH weeks AS (
    SELECT DISTINCT id_employee, date_trunc('week', start_date)::DATE AS week
    FROM activities WHERE id_employee IS NOT NULL
),
marked AS (
    SELECT *, lag(week) OVER (PARTITION BY id_employee ORDER BY week) IS DISTINCT FROM week - 7 AS opens FROM weeks
),
runs AS (
    SELECT id_employee, since, count(*) AS length
    FROM (SELECT *, max(week) FILTER (opens) OVER (PARTITION BY id_employee ORDER BY week) AS since FROM marked)
    GROUP BY ALL
)
SELECT id_employee, sum(length)::BIGINT AS active_weeks, count(*) AS streaks, max(length) AS longest_weeks,
       first(since ORDER BY length DESC, since) AS longest_from
FROM runs
GROUP BY id_employee
