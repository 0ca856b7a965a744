-- uses: latest_customers
SELECT customer_id,
       trim(msisdn, ' ') AS msisdn,
       trim(customer_name, ' ') AS customer_name,
       trim(region, ' ') AS region,
       trim(customer_type, ' ') AS customer_type,
       activation_date,
       deactivation_date
FROM latest_customers
