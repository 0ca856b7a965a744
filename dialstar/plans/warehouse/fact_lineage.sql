-- uses: load_fact_billing, load_fact_usage
WITH traced (table_name, source_id, load_date, source_system, amount, reason, fact_sk, fact_key) AS (
    SELECT 'stg_billing', billing_id, load_date, source_system, s.total_charge,
           reason, billing_sk, billing_id::VARCHAR
    FROM stg_billing s
    JOIN placed_invoices USING (billing_id)
    LEFT JOIN load_fact_billing USING (billing_id)
    UNION ALL
    SELECT 'stg_cdr', cdr_id, load_date, source_system, coalesce(charge, 0),
           reason, usage_sk, concat_ws('|', f.customer_id, f.service_id, date_sk)
    FROM stg_cdr s
    LEFT JOIN placed_usage p
           ON p.customer_id = s.customer_id AND p.service_id IS NOT DISTINCT FROM s.service_id
          AND p.usage_date = usage_start::DATE
    LEFT JOIN load_fact_usage f
           ON f.customer_id = s.customer_id AND f.service_id = s.service_id
          AND f.date_sk = strftime(usage_start, '%Y%m%d')::INT
), counted AS (
    SELECT *, count(*) AS copies FROM traced GROUP BY ALL
), judged AS (
    SELECT *, if(load_date < max(load_date) OVER (PARTITION BY table_name, source_id),
                 'superseded', coalesce(reason, 'loaded')) AS outcome
    FROM counted
)
SELECT table_name, source_id, load_date, source_system, copies, amount::DECIMAL(24, 4) AS amount,
       outcome, if(outcome = 'loaded', fact_sk, NULL) AS fact_sk,
       if(outcome = 'loaded', fact_key, NULL) AS fact_key
FROM judged
