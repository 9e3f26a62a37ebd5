SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY first_row_no) AS id, name, first_row_no, sheet_rows
FROM {{sheet_labels}}
