-- uses: load_dim_customer, detect_customer_changes
WITH incoming AS (
    SELECT customer_id, change, trim(msisdn, ' ') AS msisdn, trim(region, ' ') AS region,
           trim(customer_type, ' ') AS customer_type, activation_date,
           (SELECT greatest(DATE '2025-09-10', max(load_date)::DATE) FROM stg_customer) AS run_day
    FROM src_customer JOIN detect_customer_changes USING (customer_id)
), touched AS (
    SELECT i.*, d.cust_sk, d.effective_from
    FROM incoming i JOIN load_dim_customer d USING (customer_id)
    WHERE change = 'changed' AND is_current
), merged AS (
    SELECT * EXCLUDE (is_current), 'kept' AS action
    FROM load_dim_customer WHERE cust_sk NOT IN (SELECT cust_sk FROM touched)
    UNION ALL
    SELECT d.* EXCLUDE (effective_to, is_current), run_day - 1, 'closed'
    FROM load_dim_customer d JOIN touched USING (cust_sk) WHERE d.effective_from < run_day
    UNION ALL
    SELECT if(effective_from = run_day, cust_sk, NULL), customer_id, msisdn, region, customer_type,
           run_day, DATE '9999-12-31', if(effective_from = run_day, 'overwritten', 'opened')
    FROM touched
    UNION ALL
    SELECT NULL, customer_id, msisdn, region, customer_type,
           least(activation_date, run_day), DATE '9999-12-31', 'inserted'
    FROM incoming WHERE change = 'new'
)
SELECT coalesce(cust_sk, (SELECT count(*) FROM load_dim_customer)
                + row_number() OVER (PARTITION BY cust_sk ORDER BY customer_id)) AS cust_sk,
       customer_id, msisdn, region, customer_type, effective_from, effective_to,
       effective_to = DATE '9999-12-31' AS is_current, action
FROM merged
