-- uses: bills_per_customer, cleanse_subscription, latest_products
SELECT customer_id, cust_prod_id, customer_name, product_code, number_of_bills,
       CASE WHEN product_code IS NULL THEN 'no_product'
            WHEN number_of_bills = 0 THEN 'no_bills'
            ELSE 'ok' END AS status
FROM bills_per_customer
LEFT JOIN (SELECT * FROM cleanse_subscription WHERE is_current_flag) USING (customer_id)
LEFT JOIN latest_products USING (product_id)
WHERE customer_id IN (SELECT customer_id FROM src_customer WHERE customer_type = 'Postpaid')
