WITH elements AS MATERIALIZED {{valid_activities}},
-- Each response whose first activity is not in the table, with the earlier responses that hold it.
openers AS MATERIALIZED (
    SELECT opener.request_id, list(earlier.request_id) FILTER (earlier.request_id IS NOT NULL) AS holders
    FROM (SELECT * FROM elements ANTI JOIN activities USING (id_employee, start_date) WHERE pos = 0) opener
    LEFT JOIN elements earlier
           ON earlier.id_employee = opener.id_employee AND earlier.start_date = opener.start_date
          AND earlier.request_id < opener.request_id
    GROUP BY opener.request_id
),
-- Those without holders are stored. The others take their turn as [request_id, holders...].
turns AS (
    SELECT list(request_id) FILTER (holders IS NULL) AS unopposed,
           list([request_id] || holders ORDER BY request_id) FILTER (holders IS NOT NULL) AS opposed
    FROM openers
),
taken AS (
    SELECT unnest(list_reduce(
        [unopposed] || coalesce(opposed, []),
        lambda so_far, turn: if(list_has_any(so_far, turn[2:]), so_far, so_far || turn[:1])
    )) AS request_id
    FROM turns
)
SELECT (SELECT coalesce(max(id), 0) FROM activities) + row_number() OVER (ORDER BY request_id, pos) AS id, *
FROM elements
WHERE request_id IN (SELECT request_id FROM taken)
