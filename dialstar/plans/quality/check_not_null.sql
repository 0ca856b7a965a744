WITH filled AS (
    SELECT 'stg_customer' AS table_name, count(*) AS rows_checked, count(COLUMNS(*))
    FROM stg_customer
    UNION ALL BY NAME
    SELECT 'stg_customer_product' AS table_name, count(*) AS rows_checked, count(COLUMNS(*))
    FROM stg_customer_product
    UNION ALL BY NAME
    SELECT 'stg_billing' AS table_name, count(*) AS rows_checked, count(COLUMNS(*)) FROM stg_billing
    UNION ALL BY NAME
    SELECT 'stg_cdr' AS table_name, count(*) AS rows_checked, count(COLUMNS(*)) FROM stg_cdr
)
SELECT table_name, name AS column_name, rows_checked, rows_checked - value AS violations
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, rows_checked)))
WHERE name NOT IN ('deactivation_date', 'end_date', 'payment_date', 'last_updated')
