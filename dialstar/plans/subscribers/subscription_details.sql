-- uses: cleanse_subscription, cleanse_customer, latest_products
SELECT cust_prod_id, customer_id, customer_name, region, customer_type,
       product_id, product_code, product_type, monthly_fee, start_date, end_date
FROM cleanse_subscription
JOIN cleanse_customer USING (customer_id)
JOIN latest_products USING (product_id)
