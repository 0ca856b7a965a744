-- uses: latest_usage
SELECT customer_id, service_id, usage_date, count(*) AS records,
       coalesce(sum(quantity), 0)::DECIMAL(22, 3) AS total_quantity,
       coalesce(sum(charge), 0)::DECIMAL(24, 4) AS total_revenue
FROM latest_usage
GROUP BY ALL
