SELECT * EXCLUDE (msg_value, elevation_m)
         REPLACE (make_timestamp(start_date) AS start_date, make_timestamp(end_date) AS end_date)
FROM {{decoded_messages}}
