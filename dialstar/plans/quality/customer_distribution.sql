SELECT customer_type, region, count(*) AS customer_count,
       count(*) - count(deactivation_date) AS active_customers,
       row_number() OVER (ORDER BY count(*) DESC, customer_type, region)::INT AS position
FROM src_customer
GROUP BY customer_type, region
