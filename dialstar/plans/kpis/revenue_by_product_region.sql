-- uses: revenue_items, latest_products
WITH held AS (
    SELECT r.customer_id, day, arg_max(a.product_id, (start_date, cust_prod_id)) AS product_id
    FROM (SELECT DISTINCT customer_id, day FROM revenue_items) r
    JOIN placed_assignments a
      ON a.customer_id = r.customer_id AND a.reason IS NULL
     AND day BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
    GROUP BY r.customer_id, day
)
SELECT month, p.product_id, region, product_code,
       sum(billed)::DECIMAL(24, 4) AS billed_revenue,
       sum(prepaid)::DECIMAL(24, 4) AS prepaid_revenue,
       sum(billed + prepaid)::DECIMAL(24, 4) AS revenue
FROM revenue_items r
LEFT JOIN held h USING (customer_id, day)
LEFT JOIN latest_products p ON p.product_id = coalesce(r.product_id, h.product_id)
GROUP BY ALL
