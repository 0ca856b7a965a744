-- uses: placed_invoices, placed_usage
WITH items (table_name, month, records, amount, reason) AS (
    SELECT 'fact_billing', month, 1, total_charge, reason FROM placed_invoices
    UNION ALL
    SELECT 'fact_usage', month, records, total_revenue, reason FROM placed_usage
)
SELECT table_name, month,
       sum(records)::BIGINT AS source_records,
       sum(amount)::DECIMAL(24, 4) AS source_amount,
       count(*) FILTER (reason IS NULL) AS fact_rows,
       sum(if(reason IS NULL, amount, 0))::DECIMAL(24, 4) AS loaded_amount,
       sum(if(reason IS NULL, 0, amount))::DECIMAL(24, 4) AS unloaded_amount
FROM items
GROUP BY table_name, month
