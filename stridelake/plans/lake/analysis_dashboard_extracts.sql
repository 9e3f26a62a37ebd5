WITH granted AS (
    SELECT if(grouping(movement_means) = 0, 'benefits_by_commute_mode', 'benefits') AS chart,
           movement_means AS category,
           count(*)::DOUBLE AS employees,
           (count(*) FILTER (bonus > 0))::DOUBLE AS bonus_recipients,
           coalesce(sum(bonus), 0) AS bonus_cost,
           (count(*) FILTER (movement_means_anomaly))::DOUBLE AS commute_anomalies,
           (count(*) FILTER (extra_days > 0))::DOUBLE AS extra_days_recipients,
           sum(extra_days)::DOUBLE AS extra_days
    FROM {{benefits_snapshot}}
    GROUP BY ROLLUP (movement_means)
    HAVING count(*) > 0
),
practised AS (
    SELECT CASE grouping(name, month) WHEN 1 THEN 'activities_by_sport' WHEN 2 THEN 'activities_by_month'
                ELSE 'activities' END AS chart,
           coalesce(name, month) AS category,
           count(*)::DOUBLE AS logged_activities,
           coalesce(sum(distance / 1000) FILTER (distance > 0 AND isfinite(distance)), 0) AS km,
           coalesce(sum((end_date - start_date) / 3600e6) FILTER (end_date > start_date), 0) AS hours
    FROM (SELECT *, strftime(make_timestamp(start_date), '%Y-%m-01') AS month
          FROM {{changes_to_lake}}
          QUALIFY row_number() OVER (
              PARTITION BY id ORDER BY start_date DESC, end_date DESC, distance DESC, name DESC
          ) = 1)
    WHERE id IS NOT NULL
    GROUP BY GROUPING SETS ((), (name), (month))
    HAVING count(*) > 0
)
FROM granted UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (chart, category))))
UNION ALL
FROM practised UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (chart, category))))
