SELECT field,
       name AS label,
       first_value(name) OVER (
           PARTITION BY field, nfc_normalize(lower(trim(name, ' '))) ORDER BY sheet_rows DESC, first_row_no
       ) AS preferred,
       sheet_rows
FROM {{sheet_labels}}
WHERE name IS NOT NULL
QUALIFY label <> preferred
