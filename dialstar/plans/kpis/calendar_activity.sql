-- uses: load_dim_date, load_fact_billing, load_fact_usage
SELECT d.*,
       coalesce(invoices, 0) AS invoices, coalesce(billed, 0)::DECIMAL(22, 2) AS billed,
       coalesce(users, 0) AS users, coalesce(charges, 0)::DECIMAL(24, 4) AS usage_charges
FROM load_dim_date d
LEFT JOIN (
    SELECT date_sk, count(*) AS invoices, sum(total_charge) AS billed
    FROM load_fact_billing GROUP BY ALL
) USING (date_sk)
LEFT JOIN (
    SELECT date_sk, count(DISTINCT customer_id) AS users, sum(total_revenue) AS charges
    FROM load_fact_usage GROUP BY ALL
) USING (date_sk)
