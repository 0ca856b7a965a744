-- uses: load_dim_date, load_fact_billing, load_fact_usage, load_rejects
WITH loaded (table_name, rows_loaded, amount) AS (
    SELECT 'dim_date', count(*), NULL FROM load_dim_date
    UNION ALL SELECT 'dim_product', count(*), NULL FROM load_dim_product
    UNION ALL SELECT 'dim_service', count(*), NULL FROM load_dim_service
    UNION ALL SELECT 'dim_customer', count(*), NULL FROM load_dim_customer
    UNION ALL SELECT 'dim_customer_product', count(*), NULL FROM load_dim_customer_product
    UNION ALL
    SELECT 'fact_billing', count(*), coalesce(sum(total_charge), 0)::DECIMAL(24, 4)
    FROM load_fact_billing
    UNION ALL
    SELECT 'fact_usage', count(*), coalesce(sum(total_revenue), 0)::DECIMAL(24, 4)
    FROM load_fact_usage
)
SELECT table_name, rows_loaded,
       (SELECT count(*) FROM load_rejects r WHERE r.table_name = l.table_name) AS rows_rejected,
       amount
FROM loaded l
