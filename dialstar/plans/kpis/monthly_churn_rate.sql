-- uses: opening_customers
SELECT month, count(customer_id) AS opening_base, count(*) FILTER (leaves) AS churned,
       churned / nullif(opening_base, 0) AS churn_rate
FROM report_months LEFT JOIN opening_customers USING (month)
GROUP BY month
