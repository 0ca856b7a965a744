-- uses: cleanse_customer
SELECT customer_id, msisdn, region, customer_type, DATE '2025-09-10' AS as_of
FROM cleanse_customer
WHERE activation_date <= as_of AND coalesce(deactivation_date > as_of, true)
