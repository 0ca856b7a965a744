-- uses: latest_usage
SELECT cdr_id,
       min(cdr_id) OVER (
           PARTITION BY customer_id, service_id, usage_start, usage_end, quantity
       ) AS original_cdr_id,
       customer_id, charge
FROM latest_usage
QUALIFY cdr_id <> original_cdr_id
