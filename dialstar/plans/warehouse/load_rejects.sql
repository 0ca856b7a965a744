-- uses: placed_assignments, placed_invoices, placed_usage
SELECT 'dim_customer_product' AS table_name, cust_prod_id AS source_id, customer_id,
       NULL::BIGINT AS service_id, start_date AS event_date, NULL::DECIMAL(24, 4) AS amount, reason
FROM placed_assignments WHERE reason IS NOT NULL
UNION ALL
SELECT 'fact_billing', billing_id, customer_id, NULL, invoice_issued_date, total_charge, reason
FROM placed_invoices WHERE reason IS NOT NULL
UNION ALL
SELECT 'fact_usage', NULL, customer_id, service_id, usage_date, total_revenue, reason
FROM placed_usage WHERE reason IS NOT NULL
