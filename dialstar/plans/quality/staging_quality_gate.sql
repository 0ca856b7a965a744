WITH checked (table_name, recency, outcome) AS (
    SELECT 'stg_customer', row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC),
           CASE WHEN msisdn || customer_name || region || customer_type IS NULL THEN 'missing'
                WHEN trim(customer_type, ' ') NOT IN ('Prepaid', 'Postpaid') THEN 'domain'
                WHEN length(trim(msisdn, ' ')) > 15 OR length(trim(customer_name, ' ')) > 100
                     OR length(trim(region, ' ')) > 50 THEN 'length' END
    FROM stg_customer
    UNION ALL
    SELECT 'stg_customer_product',
           row_number() OVER (PARTITION BY cust_prod_id ORDER BY load_date DESC),
           CASE WHEN product_id IS NULL THEN 'missing'
                WHEN customer_id NOT IN (SELECT customer_id FROM stg_customer)
                     OR product_id NOT IN (SELECT product_id FROM stg_product) THEN 'orphan' END
    FROM stg_customer_product
    UNION ALL
    SELECT 'stg_billing', row_number() OVER (PARTITION BY billing_id ORDER BY load_date DESC),
           CASE WHEN amount_paid IS NULL THEN 'missing'
                WHEN customer_id NOT IN (SELECT customer_id FROM stg_customer) THEN 'orphan' END
    FROM stg_billing
    UNION ALL
    SELECT 'stg_cdr', row_number() OVER (PARTITION BY cdr_id ORDER BY load_date DESC),
           CASE WHEN service_id IS NULL OR usage_end IS NULL
                     OR quantity IS NULL OR charge IS NULL THEN 'missing'
                WHEN customer_id NOT IN (SELECT customer_id FROM stg_customer)
                     OR service_id NOT IN (SELECT service_id FROM stg_service) THEN 'orphan' END
    FROM stg_cdr
)
SELECT table_name, if(recency > 1, 'superseded', coalesce(outcome, 'passed')) AS outcome,
       count(*) AS row_count
FROM checked
GROUP BY 1, 2
