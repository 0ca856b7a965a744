-- uses: cleanse_subscription, latest_products, report_months
WITH RECURSIVE held AS (
    SELECT month, customer_id, arg_max(product_id, (start_date, cust_prod_id)) AS product_id
    FROM report_months
    JOIN cleanse_subscription
      ON last_day(month) BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
    JOIN latest_products USING (product_id)
    GROUP BY month, customer_id
), observed AS (
    SELECT a.product_id, b.product_id AS next_product_id,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS rate
    FROM held a
    LEFT JOIN held b ON b.customer_id = a.customer_id AND b.month = a.month + INTERVAL 1 MONTH
    WHERE a.month < DATE '2025-08-01'
    GROUP BY a.product_id, b.product_id
), rates AS (
    SELECT * FROM observed WHERE next_product_id IS NOT NULL
    UNION ALL
    SELECT product_id, product_id, if(product_id IN (SELECT product_id FROM observed), 0, 1)
    FROM latest_products
), projected (product_id, months_ahead, expected_customers) AS (
    SELECT product_id, 0, count(customer_id)::DOUBLE
    FROM latest_products
    LEFT JOIN (SELECT * FROM held WHERE month = DATE '2025-08-01') USING (product_id)
    GROUP BY product_id
    UNION ALL
    SELECT next_product_id, months_ahead + 1, sum(expected_customers * rate)
    FROM projected JOIN rates USING (product_id)
    WHERE months_ahead < 12
    GROUP BY next_product_id, months_ahead
)
SELECT * FROM projected
