SELECT date_trunc('month', start_date)::DATE AS start_month,
       date_trunc('month', log_ts)::DATE AS arrival_month,
       count(*) AS activity_count,
       avg(log_ts::DATE - start_date::DATE) AS mean_delay_days,
       max(log_ts::DATE - start_date::DATE)::INT AS max_delay_days
FROM {{first_inserts}}
WHERE start_date IS NOT NULL
GROUP BY ALL
