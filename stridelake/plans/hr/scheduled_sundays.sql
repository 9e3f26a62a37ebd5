-- The Sundays within three days of the 5th or the 20th, over the twelve months up to 2025-01-24.
SELECT list(day) AS sundays
FROM generate_series(DATE '2024-02-01', DATE '2025-01-24', INTERVAL 1 DAY) AS days (day)
WHERE isodow(day) = 7 AND (abs(dayofmonth(day) - 5) <= 3 OR abs(dayofmonth(day) - 20) <= 3)
