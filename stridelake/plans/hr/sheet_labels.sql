-- The distinct labels of the sheets.
SELECT dimension, field, name, min(row_no) AS first_row_no, count(*) AS sheet_rows
FROM (
    SELECT 'business_units' AS dimension, 'bu' AS field, bu AS name, row_no FROM hr_sheet
    UNION ALL SELECT 'movement_means', 'movement_means', movement_means, row_no FROM hr_sheet
    UNION ALL SELECT 'contract_types', 'contract_type', contract_type, row_no FROM hr_sheet
    UNION ALL SELECT 'sports', 'sport', sport, row_no FROM sport_sheet WHERE sport IS NOT NULL
)
GROUP BY ALL
