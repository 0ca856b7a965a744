-- uses: opening_customers, cleanse_subscription
WITH held AS (
    SELECT month, leaves, product_id
    FROM opening_customers c
    LEFT JOIN cleanse_subscription a
           ON a.customer_id = c.customer_id
          AND month - 1 BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
    QUALIFY row_number() OVER (
        PARTITION BY month, c.customer_id ORDER BY start_date DESC, cust_prod_id DESC
    ) = 1
)
SELECT month, product_id, count(*) AS opening_base, count(*) FILTER (leaves) AS churned,
       churned / opening_base AS churn_rate
FROM held
GROUP BY month, product_id
