WITH moments AS (SELECT DISTINCT processed_at FROM change_batches),
-- The stream numbers the batches that find something. Its start sets the timer too.
events AS (
    SELECT processed_at, row_number() OVER (ORDER BY processed_at) - 1 AS batch, count(*) AS messages
    FROM activity_changes ASOF JOIN moments ON log_ts <= processed_at
    GROUP BY processed_at
    UNION ALL
    SELECT min(processed_at), NULL, 0 FROM moments HAVING count(*) > 0
),
spells AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 SECOND) OVER (ORDER BY processed_at) AS spell
    FROM (SELECT *, processed_at - lag(processed_at) OVER (ORDER BY processed_at) AS pause FROM events)
)
SELECT spell + 1 AS benefits_version, max(processed_at) + INTERVAL 60 SECOND AS fired_at,
       min(batch) AS first_batch, max(batch) AS last_batch, sum(messages)::BIGINT AS messages
FROM spells
GROUP BY spell
