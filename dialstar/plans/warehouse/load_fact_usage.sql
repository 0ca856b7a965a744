-- uses: placed_usage
SELECT ((row_number() OVER (PARTITION BY usage_date, bucket ORDER BY customer_id, service_id) - 1)
           * 1021 + bucket) * 65536 + (usage_date - DATE '1970-01-01') + 1 AS usage_sk,
       cust_sk, service_sk, customer_id, effective_from, service_id,
       strftime(usage_date, '%Y%m%d')::INT AS date_sk,
       total_quantity::DECIMAL(12, 3) AS total_quantity,
       total_revenue::DECIMAL(12, 4) AS total_revenue
FROM (SELECT *, (customer_id % 1021 + 1021) % 1021 AS bucket FROM placed_usage)
WHERE reason IS NULL
