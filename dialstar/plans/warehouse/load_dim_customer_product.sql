-- uses: placed_assignments, load_dim_customer, load_dim_product
SELECT row_number() OVER (ORDER BY cust_prod_id, effective_from) AS cust_prod_sk,
       cust_sk, product_sk, cust_prod_id, customer_id, effective_from, product_id,
       strftime(start_date, '%Y%m%d')::INT AS start_date_sk,
       strftime(end_date, '%Y%m%d')::INT AS end_date_sk,
       end_date IS NULL AS is_current
FROM placed_assignments
JOIN load_dim_customer USING (customer_id)
JOIN load_dim_product USING (product_id)
WHERE reason IS NULL
