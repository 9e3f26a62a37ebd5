-- The responses whose body is a JSON array of objects with fields of the right types.
WITH parsed AS MATERIALIZED (
    SELECT request_id, id_employee, fetched_at, try_cast(body AS JSON) AS document
    FROM feed_responses
    WHERE http_status = 200
)
SELECT request_id, id_employee AS requested_employee, fetched_at, json_extract(document, '$[*]') AS elements
FROM parsed
WHERE json_type(document) = 'ARRAY'
  AND len(list_filter(json_extract(document, '$[*]'), lambda e: NOT (
      json_type(e) = 'OBJECT'
      AND len(list_filter(['id_employee', 'id_sport'], lambda f: NOT (
          coalesce(json_type(e, f), 'NULL') = 'NULL'
          OR (json_type(e, f) IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(e, f) AS BIGINT) IS NOT NULL)
      ))) = 0
      AND coalesce(json_type(e, 'distance'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
      AND coalesce(json_type(e, 'start_date'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(e, 'end_date'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(e, 'comment'), 'NULL') IN ('NULL', 'VARCHAR')
  ))) = 0
