-- Each customer's most recently loaded row, as staged.
SELECT * FROM stg_customer
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC) = 1
