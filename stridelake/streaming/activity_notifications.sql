SELECT log_partition, log_offset, id_employee, 'activities' AS channel, message
FROM {{composed_posts}}
WHERE reject IS NULL
