-- The natural keys of the rows that the warehouse preview shows.
-- uses: load_fact_billing, load_fact_usage
WITH numbered (table_name, position, row_key) AS (
    SELECT 'dim_product', row_number() OVER (ORDER BY product_id), product_id::VARCHAR
    FROM load_dim_product
    UNION ALL
    SELECT 'dim_service', row_number() OVER (ORDER BY service_id), service_id::VARCHAR
    FROM load_dim_service
    UNION ALL
    SELECT 'dim_customer', row_number() OVER (ORDER BY customer_id, effective_from),
           concat_ws('|', customer_id, effective_from)
    FROM load_dim_customer
    UNION ALL
    SELECT 'dim_customer_product', row_number() OVER (ORDER BY cust_prod_id, effective_from),
           concat_ws('|', cust_prod_id, effective_from)
    FROM load_dim_customer_product
    UNION ALL
    SELECT 'fact_billing', row_number() OVER (ORDER BY billing_id), billing_id::VARCHAR
    FROM load_fact_billing
    UNION ALL
    SELECT 'fact_usage', row_number() OVER (ORDER BY customer_id, service_id, date_sk),
           concat_ws('|', customer_id, service_id, date_sk)
    FROM load_fact_usage
)
SELECT table_name, position::INT AS position, row_key FROM numbered WHERE position <= 3
