WITH marked AS (
    SELECT id_employee, log_ts,
           coalesce(log_ts > lag(log_ts) OVER (PARTITION BY id_employee ORDER BY log_ts) + INTERVAL 60 SECOND, true)
               AS opens
    FROM {{decoded_messages}}
    WHERE id_employee IS NOT NULL
)
SELECT id_employee, min(log_ts) AS burst_start, max(log_ts) + INTERVAL 60 SECOND AS idle_at, count(*) AS changes
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY id_employee ORDER BY log_ts) AS burst FROM marked)
GROUP BY id_employee, burst
