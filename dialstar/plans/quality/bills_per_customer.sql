-- uses: cleanse_billing
SELECT customer_id, customer_name, count(billing_id) AS number_of_bills
FROM src_customer LEFT JOIN cleanse_billing USING (customer_id)
GROUP BY ALL
