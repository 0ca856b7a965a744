-- uses: cleanse_customer, cleanse_subscription, cleanse_billing, latest_usage, active_customers
SELECT customer_id, region, customer_type,
       customer_id IN (SELECT customer_id FROM active_customers) AS is_active,
       (SELECT product_id FROM cleanse_subscription a
        WHERE a.customer_id = c.customer_id AND is_current_flag
        ORDER BY start_date DESC, cust_prod_id DESC LIMIT 1) AS current_product_id,
       coalesce(assignments, 0) AS assignments,
       coalesce(invoices, 0) AS invoices,
       coalesce(billed, 0)::DECIMAL(22, 2) AS billed,
       coalesce(paid, 0)::DECIMAL(22, 2) AS paid,
       coalesce(usage_records, 0) AS usage_records,
       coalesce(usage_charge, 0)::DECIMAL(24, 4) AS usage_charge,
       coalesce(services_used, 0) AS services_used,
       coalesce(usage_days, 0) AS usage_days,
       last_usage
FROM cleanse_customer c
LEFT JOIN (
    SELECT customer_id, count(*) AS assignments FROM cleanse_subscription GROUP BY ALL
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS invoices, sum(total_charge) AS billed, sum(amount_paid) AS paid
    FROM cleanse_billing GROUP BY ALL
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS usage_records, sum(charge) AS usage_charge,
           count(DISTINCT service_id) AS services_used, count(DISTINCT usage_date) AS usage_days,
           max(usage_start) AS last_usage
    FROM latest_usage GROUP BY ALL
) USING (customer_id)
