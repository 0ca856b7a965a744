WITH checked (table_name, column_name, source_id, load_date, value) AS (
    SELECT 'stg_customer', 'customer_id', customer_id, load_date, customer_id::VARCHAR
    FROM stg_customer
    UNION ALL
    SELECT 'stg_customer_product', 'cust_prod_id', cust_prod_id, load_date, cust_prod_id::VARCHAR
    FROM stg_customer_product
    UNION ALL
    SELECT 'stg_billing', 'billing_id', billing_id, load_date, billing_id::VARCHAR FROM stg_billing
    UNION ALL SELECT 'stg_cdr', 'cdr_id', cdr_id, load_date, cdr_id::VARCHAR FROM stg_cdr
    UNION ALL
    SELECT 'stg_product', 'product_id', product_id, load_date, product_id::VARCHAR FROM stg_product
    UNION ALL
    SELECT 'stg_service', 'service_name', service_id, NULL, trim(service_name, ' ') FROM stg_service
    UNION ALL
    SELECT 'stg_customer', 'msisdn', customer_id, load_date, trim(msisdn, ' ') FROM stg_customer
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC) = 1
    UNION ALL
    SELECT 'stg_product', 'product_code', product_id, load_date, trim(product_code, ' ')
    FROM stg_product
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_date DESC) = 1
)
SELECT table_name, column_name, source_id, load_date, value, count(*) AS copies,
       (sum(count(*)) OVER (PARTITION BY table_name, column_name, value))::BIGINT AS holders
FROM checked
WHERE value IS NOT NULL
GROUP BY table_name, column_name, source_id, load_date, value
QUALIFY holders > 1
