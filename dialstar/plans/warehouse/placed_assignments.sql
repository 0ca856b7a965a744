-- Every assignment, with the reason why it cannot be loaded, if any.
-- uses: cleanse_subscription
SELECT *,
       CASE WHEN year(start_date) NOT BETWEEN 2020 AND 2026
                 OR year(end_date) NOT BETWEEN 2020 AND 2026 THEN 'outside_calendar'
            WHEN customer_id NOT IN (SELECT customer_id FROM stg_customer) THEN 'no_customer'
            WHEN product_id IS NULL
                 OR product_id NOT IN (SELECT product_id FROM stg_product) THEN 'no_product'
       END AS reason
FROM cleanse_subscription
