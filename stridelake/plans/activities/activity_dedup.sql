SELECT *, count(*) OVER same AS copies
FROM activities
WINDOW same AS (PARTITION BY id_employee, start_date, if(id_employee IS NULL, id, NULL))
QUALIFY id = min(id) OVER same
