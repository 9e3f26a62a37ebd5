-- The elements of the readable responses, typed.
WITH texts AS (
    SELECT *, e ->> 'start_date' AS start_text, e ->> 'end_date' AS end_text,
           '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d' AS form
    FROM (SELECT * EXCLUDE (elements), unnest(elements) AS e, generate_subscripts(elements, 1) AS i
          FROM {{readable_responses}})
)
SELECT request_id,
       (i - 1)::INT AS pos,
       requested_employee,
       (e ->> 'id_employee')::BIGINT AS id_employee,
       (e ->> 'id_sport')::BIGINT AS id_sport,
       (e ->> 'distance')::DOUBLE AS distance,
       CASE WHEN regexp_full_match(start_text, form) THEN try_cast(start_text AS TIMESTAMP) END AS start_date,
       CASE WHEN regexp_full_match(end_text, form) THEN try_cast(end_text AS TIMESTAMP) END AS end_date,
       e ->> 'comment' AS comment,
       (start_text IS NOT NULL AND start_date IS NULL) OR (end_text IS NOT NULL AND end_date IS NULL) AS bad_date,
       start_text IS NULL OR end_text IS NULL AS missing_date,
       fetched_at
FROM texts
