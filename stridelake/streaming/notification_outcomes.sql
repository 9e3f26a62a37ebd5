SELECT log_partition, log_offset, coalesce(reject, if(length(message) > 95, 'refused', 'sent')) AS outcome, message
FROM {{composed_posts}}
