SELECT log_partition,
       lag(log_offset) OVER log + 1 AS first_lost,
       log_offset - 1 AS last_lost,
       last_lost - first_lost + 1 AS lost,
       lag(log_ts) OVER log AS before_ts,
       log_ts AS after_ts
FROM activity_changes
WINDOW log AS (PARTITION BY log_partition ORDER BY log_offset)
QUALIFY lost > 0
