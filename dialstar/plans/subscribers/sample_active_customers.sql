-- uses: active_customers
SELECT row_number() OVER (ORDER BY md5('42:sample:' || customer_id), customer_id)::INT AS position,
       customer_id
FROM active_customers
QUALIFY position <= 50
