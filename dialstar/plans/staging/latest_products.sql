-- Each product's most recently loaded row.
SELECT product_id, product_code, product_name, product_type, monthly_fee
FROM stg_product
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_date DESC) = 1
