WITH marked AS (
    SELECT log_ts, coalesce(log_ts > lag(log_ts) OVER (ORDER BY log_ts) + INTERVAL 60 SECOND, true) AS opens
    FROM activity_changes
)
SELECT min(log_ts) AS burst_start, max(log_ts) + INTERVAL 60 SECOND AS idle_at, count(*) AS messages
FROM (SELECT log_ts, sum(opens::INT) OVER (ORDER BY log_ts) AS burst FROM marked)
GROUP BY burst
