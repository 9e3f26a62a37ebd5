WITH weeks AS (
    SELECT id_employee, date_trunc('week', start_date)::DATE AS week_start, count(*) AS activity_count,
           (sum(greatest(epoch_us(end_date) - epoch_us(start_date), 0)) // 3600000000)::BIGINT AS hours
    FROM activities
    GROUP BY ALL
)
SELECT weeks.*,
       format('Bravo {} {}! Vous avez fait {} heures de sport la semaine du lundi {} {} {}',
              first_name, last_name, hours,
              day(week_start), {{french_dates}}.months[month(week_start)], year(week_start)) AS message
FROM weeks
JOIN employees USING (id_employee)
WHERE first_name IS NOT NULL AND last_name IS NOT NULL
