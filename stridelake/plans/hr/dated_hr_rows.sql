-- The rows of the export with real dates, and flags for the date texts that are no real day.
WITH parsed AS (
    SELECT *,
           list_transform([birth_date, hire_date], lambda written: CASE
               WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d') THEN try_cast(written AS DATE)
               WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}') THEN try_strptime(written, '%m/%d/%Y')::DATE
           END) AS days
    FROM hr_sheet
)
SELECT * EXCLUDE (days) REPLACE (days[1] AS birth_date, days[2] AS hire_date),
       parsed.birth_date IS NOT NULL AND days[1] IS NULL AS bad_birth_date,
       parsed.hire_date IS NOT NULL AND days[2] IS NULL AS bad_hire_date
FROM parsed
