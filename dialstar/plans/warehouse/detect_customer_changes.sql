-- uses: cleanse_customer
WITH compared AS (
    SELECT customer_id,
           trim(s.msisdn, ' ') IS DISTINCT FROM c.msisdn AS msisdn_changed,
           trim(s.region, ' ') IS DISTINCT FROM c.region AS region_changed,
           trim(s.customer_type, ' ') IS DISTINCT FROM c.customer_type AS type_changed
    FROM src_customer s JOIN cleanse_customer c USING (customer_id)
)
SELECT customer_id,
       CASE WHEN msisdn_changed IS NULL THEN 'new'
            WHEN msisdn_changed OR region_changed OR type_changed THEN 'changed'
            ELSE 'unchanged' END AS change,
       msisdn_changed, region_changed, type_changed
FROM src_customer LEFT JOIN compared USING (customer_id)
