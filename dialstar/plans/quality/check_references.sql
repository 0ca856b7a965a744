WITH checked (table_name, column_name, rows_checked, orphans) AS (
    SELECT 'stg_customer_product', 'customer_id', count(*),
           list(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM stg_customer))
    FROM stg_customer_product
    UNION ALL
    SELECT 'stg_billing', 'customer_id', count(*),
           list(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM stg_customer))
    FROM stg_billing
    UNION ALL
    SELECT 'stg_cdr', 'customer_id', count(*),
           list(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM stg_customer))
    FROM stg_cdr
    UNION ALL
    SELECT 'stg_customer_product', 'product_id', count(*),
           list(product_id) FILTER (product_id NOT IN (SELECT product_id FROM stg_product))
    FROM stg_customer_product
    UNION ALL
    SELECT 'stg_cdr', 'service_id', count(*),
           list(service_id) FILTER (service_id NOT IN (SELECT service_id FROM stg_service))
    FROM stg_cdr
)
SELECT table_name, column_name, rows_checked,
       coalesce(list_count(orphans), 0)::BIGINT AS violations,
       coalesce(list_unique(orphans), 0)::BIGINT AS missing_values
FROM checked
