SELECT customer_id, msisdn, customer_name, region, customer_type, activation_date,
       deactivation_date, last_updated,
       TIMESTAMP '2025-09-11 02:00:00' AS load_date, 'crm_delta' AS source_system
FROM src_customer
WHERE last_updated <= TIMESTAMP '2025-09-11 02:00:00'
  AND coalesce(last_updated > (SELECT max(last_updated) FROM stg_customer), true)
