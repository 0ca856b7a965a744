-- uses: latest_customers
SELECT customer_id,
       CASE WHEN s.customer_id IS NULL THEN 'purged'
            WHEN c.customer_id IS NULL THEN 'never_staged'
            ELSE 'edited' END AS finding,
       s.last_updated
FROM src_customer s FULL JOIN latest_customers c USING (customer_id)
WHERE (s.last_updated IS NULL OR s.last_updated <= (SELECT max(last_updated) FROM stg_customer))
  AND (s.msisdn IS DISTINCT FROM c.msisdn
       OR s.customer_name IS DISTINCT FROM c.customer_name
       OR s.region IS DISTINCT FROM c.region
       OR s.customer_type IS DISTINCT FROM c.customer_type
       OR s.activation_date IS DISTINCT FROM c.activation_date
       OR s.deactivation_date IS DISTINCT FROM c.deactivation_date)
