-- uses: active_customers, cleanse_subscription, latest_products
WITH held AS (
    SELECT customer_id, customer_type, cust_prod_id, product_id
    FROM active_customers JOIN cleanse_subscription USING (customer_id)
    WHERE as_of BETWEEN start_date AND coalesce(end_date, as_of)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY start_date DESC, cust_prod_id DESC
    ) = 1
)
SELECT held.*, product_type
FROM held JOIN latest_products USING (product_id)
WHERE product_type IS DISTINCT FROM customer_type
