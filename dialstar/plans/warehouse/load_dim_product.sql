-- uses: latest_products
SELECT row_number() OVER (ORDER BY product_id) AS product_sk, * FROM latest_products
