WITH checked (table_name, column_name, value) AS (
    SELECT 'stg_customer', 'customer_type', customer_type FROM stg_customer
    UNION ALL
    SELECT 'stg_product', 'product_type', product_type FROM stg_product
)
SELECT *, count(*) AS violations
FROM checked
WHERE value NOT IN ('Prepaid', 'Postpaid')
GROUP BY ALL
