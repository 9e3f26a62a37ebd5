-- Every message of the log with its congratulation, or the reason why it gets none.
WITH images AS (
    SELECT *, timezone('Europe/Paris', timezone('UTC', make_timestamp(start_date))) AS shown, {{french_dates}} AS french
    FROM {{decoded_messages}}
)
SELECT log_partition, log_offset, i.id_employee,
       CASE WHEN NOT has_after THEN 'no_image'
            WHEN start_date IS NULL OR end_date IS NULL THEN 'no_date'
            WHEN first_name IS NULL OR last_name IS NULL THEN 'no_employee'
            WHEN sports.name IS NULL THEN 'no_sport' END AS reject,
       CASE WHEN reject IS NULL THEN format(
           'Bravo {} {}! Vous avez fait {} heures de {} le {} {} {} {}',
           first_name, last_name, trunc((end_date - start_date) / 3600e6)::BIGINT, sports.name,
           french.weekdays[isodow(shown)], day(shown), french.months[month(shown)], year(shown)
       ) END AS message
FROM images i
LEFT JOIN employees e ON e.id_employee = i.id_employee
LEFT JOIN sports ON sports.id = i.id_sport
