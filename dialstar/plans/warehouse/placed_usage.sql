-- Every daily usage total, with its version and service or the reason why it cannot be loaded.
-- uses: daily_usage, load_dim_customer, load_dim_service
SELECT u.*, c.cust_sk, c.effective_from, c.region, c.customer_type,
       s.service_sk, s.service_name, s.unit_of_measure,
       date_trunc('month', u.usage_date)::DATE AS month,
       CASE WHEN year(u.usage_date) NOT BETWEEN 2020 AND 2026 THEN 'outside_calendar'
            WHEN c.cust_sk IS NULL THEN 'no_customer'
            WHEN s.service_sk IS NULL THEN 'no_service'
            WHEN abs(total_quantity) >= 1000000000
                 OR abs(total_revenue) >= 100000000 THEN 'overflow'
       END AS reason
FROM daily_usage u
LEFT JOIN load_dim_customer c
       ON c.customer_id = u.customer_id AND u.usage_date BETWEEN c.effective_from AND c.effective_to
LEFT JOIN load_dim_service s ON s.service_id = u.service_id
