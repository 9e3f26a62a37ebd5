-- Every message with the fields of its payload; dates are still epoch microseconds.
WITH documents AS MATERIALIZED (
    SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS document FROM activity_changes
),
payloads AS (
    SELECT *,
           CASE WHEN json_type(document, '$.payload') = 'OBJECT' THEN document -> '$.payload' END AS payload
    FROM documents
),
numbers AS (
    SELECT *,
           list_transform(
               json_extract(payload, ['$.ts_ms', '$.before.id', '$.after.id', '$.after.id_employee', '$.after.id_sport',
                                      '$.after.start_date', '$.after.end_date', '$.after.elevation_m']),
               lambda v: CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT') THEN try_cast(v::VARCHAR AS BIGINT) END
           ) AS integers
    FROM payloads
)
SELECT log_partition, log_offset, log_ts, msg_value,
       CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN payload IS NULL THEN 'malformed' ELSE 'change' END AS kind,
       coalesce(json_type(payload, '$.after') = 'OBJECT', false) AS has_after,
       payload ->> '$.op' AS op,
       integers[1] AS ts_ms,
       integers[2] AS before_id,
       integers[3] AS id,
       integers[4] AS id_employee,
       integers[5] AS id_sport,
       CASE WHEN json_type(payload, '$.after.distance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (payload ->> '$.after.distance')::DOUBLE END AS distance,
       integers[6] AS start_date,
       integers[7] AS end_date,
       payload ->> '$.after.comment' AS comment,
       integers[8] AS elevation_m
FROM numbers
