-- uses: daily_usage
UNPIVOT (
    SELECT 'stg_customer' AS table_name,
           count(*) FILTER (length(msisdn) > 15) AS msisdn,
           count(*) FILTER (length(customer_name) > 100) AS customer_name,
           count(*) FILTER (length(region) > 50) AS region,
           count(*) FILTER (length(customer_type) > 10) AS customer_type
    FROM stg_customer
    UNION ALL BY NAME
    SELECT 'stg_product' AS table_name,
           count(*) FILTER (length(product_code) > 10) AS product_code,
           count(*) FILTER (length(product_name) > 100) AS product_name,
           count(*) FILTER (length(product_type) > 10) AS product_type
    FROM stg_product
    UNION ALL BY NAME
    SELECT 'stg_service' AS table_name,
           count(*) FILTER (length(service_name) > 50) AS service_name,
           count(*) FILTER (length(unit_of_measure) > 10) AS unit_of_measure
    FROM stg_service
    UNION ALL BY NAME
    SELECT 'fact_usage' AS table_name,
           count(*) FILTER (abs(total_quantity) >= 1000000000) AS total_quantity,
           count(*) FILTER (abs(total_revenue) >= 100000000) AS total_revenue
    FROM daily_usage
) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE violations
