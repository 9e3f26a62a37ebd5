WITH steps AS MATERIALIZED (
    SELECT *, (deleted, id_employee, id_sport, distance, start_date, end_date, comment) AS content FROM {{mutations}}
),
remaining AS (
    SELECT * FROM steps
    QUALIFY deleted OR content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY step)
)
SELECT id,
       (sum((NOT deleted)::INT) OVER history)::INT AS version,
       id_employee, id_sport, distance, start_date, end_date, comment,
       ts_ms AS valid_from_ms,
       lead(ts_ms) OVER history AS valid_to_ms,
       lead(step) OVER history IS NULL AS is_current
FROM remaining
WINDOW history AS (PARTITION BY id ORDER BY step)
QUALIFY NOT deleted
