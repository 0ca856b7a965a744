-- uses: cleanse_subscription, latest_products
WITH steps AS (
    SELECT customer_id, lag(product_id) OVER w AS from_product_id, product_id AS to_product_id,
           start_date - lag(start_date) OVER w AS days,
           (monthly_fee - lag(monthly_fee) OVER w)::DECIMAL(11, 2) AS fee_change
    FROM cleanse_subscription JOIN latest_products USING (product_id)
    WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, cust_prod_id)
)
SELECT from_product_id, to_product_id, count(*) AS moves, count(DISTINCT customer_id) AS customers,
       avg(days) AS mean_days_before, fee_change,
       count(*) / sum(count(*)) OVER (PARTITION BY from_product_id) AS share
FROM steps
WHERE from_product_id <> to_product_id
GROUP BY from_product_id, to_product_id, fee_change
