-- uses: latest_usage, load_dim_customer, cleanse_subscription
SELECT cdr_id, u.customer_id, usage_date, effective_from, region, customer_type,
       cust_prod_id, product_id
FROM latest_usage u
LEFT JOIN load_dim_customer c
       ON c.customer_id = u.customer_id AND usage_date BETWEEN effective_from AND effective_to
LEFT JOIN cleanse_subscription a
       ON a.customer_id = u.customer_id
      AND usage_date BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
QUALIFY row_number() OVER (PARTITION BY cdr_id ORDER BY start_date DESC, cust_prod_id DESC) = 1
