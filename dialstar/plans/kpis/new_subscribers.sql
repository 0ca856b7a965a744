-- uses: cleanse_customer
SELECT date_trunc('month', activation_date)::DATE AS month, region, customer_type,
       count(*) AS new_subscribers
FROM cleanse_customer
GROUP BY ALL
