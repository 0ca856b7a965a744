-- uses: latest_usage, cleanse_customer
SELECT customer_id,
       CASE WHEN c.customer_id IS NULL THEN 'unknown_customer'
            WHEN usage_date < activation_date THEN 'before_activation'
            WHEN usage_date >= deactivation_date THEN 'after_deactivation' END AS reason,
       count(*) AS records, coalesce(sum(charge), 0)::DECIMAL(24, 4) AS charge,
       min(usage_start) AS first_usage, max(usage_start) AS last_usage
FROM latest_usage LEFT JOIN cleanse_customer c USING (customer_id)
WHERE reason IS NOT NULL
GROUP BY 1, 2
