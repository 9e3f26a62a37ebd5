WITH stored AS (
    SELECT *, timezone('Europe/Paris', timezone('UTC', start_date)) AS shown, {{french_dates}} AS french,
           trunc((epoch_us(end_date) - epoch_us(start_date)) / 3600e6)::BIGINT AS hours
    FROM {{activity_ingest}}
)
SELECT s.id, s.id_employee, name, distance, epoch_us(start_date) AS start_date, epoch_us(end_date) AS end_date, comment,
       CASE WHEN first_name IS NULL OR last_name IS NULL THEN 'no_employee'
            WHEN name IS NULL THEN 'no_sport'
            ELSE 'sent' END AS outcome,
       CASE WHEN outcome = 'sent' THEN format(
           'Bravo {} {}! Vous avez fait {} heures de {} le {} {} {} {}', first_name, last_name, hours, name,
           french.weekdays[isodow(shown)], day(shown), french.months[month(shown)], year(shown)
       ) END AS message
FROM stored s
LEFT JOIN employees e ON e.id_employee = s.id_employee
LEFT JOIN sports ON sports.id = s.id_sport
