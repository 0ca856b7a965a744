-- uses: latest_customers, latest_products
WITH checked (table_name, column_name, all_values) AS (
    SELECT 'stg_customer', 'customer_id', list(customer_id::VARCHAR) FROM stg_customer
    UNION ALL
    SELECT 'stg_customer_product', 'cust_prod_id', list(cust_prod_id::VARCHAR)
    FROM stg_customer_product
    UNION ALL SELECT 'stg_billing', 'billing_id', list(billing_id::VARCHAR) FROM stg_billing
    UNION ALL SELECT 'stg_cdr', 'cdr_id', list(cdr_id::VARCHAR) FROM stg_cdr
    UNION ALL SELECT 'stg_product', 'product_id', list(product_id::VARCHAR) FROM stg_product
    UNION ALL SELECT 'stg_service', 'service_name', list(service_name) FROM stg_service
    UNION ALL SELECT 'stg_customer', 'msisdn', list(msisdn) FROM latest_customers
    UNION ALL SELECT 'stg_product', 'product_code', list(product_code) FROM latest_products
), counted AS (
    SELECT table_name, column_name, count(value) AS holders
    FROM (
        SELECT table_name, column_name, unnest(list_append(all_values, NULL)) AS value FROM checked
    )
    GROUP BY table_name, column_name, trim(value, ' ')
)
SELECT table_name, column_name, count(*) FILTER (holders > 1) AS repeated_values,
       sum(greatest(holders - 1, 0))::BIGINT AS surplus_rows
FROM counted
GROUP BY ALL
