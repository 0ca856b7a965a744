-- uses: latest_usage
SELECT cdr_id, customer_id, service_id, usage_start, usage_end, quantity,
       coalesce(charge, 0)::DECIMAL(10, 4) AS revenue
FROM latest_usage
