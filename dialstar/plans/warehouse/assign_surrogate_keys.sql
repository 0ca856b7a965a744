-- uses: latest_usage
SELECT cdr_id, customer_id, usage_start,
       row_number() OVER (ORDER BY customer_id, usage_start, cdr_id) AS record_sk
FROM latest_usage
