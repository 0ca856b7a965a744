SELECT cust_prod_id, customer_id, product_id, start_date, end_date,
       end_date IS NULL AS is_current_flag
FROM stg_customer_product
QUALIFY row_number() OVER (PARTITION BY cust_prod_id ORDER BY load_date DESC) = 1
