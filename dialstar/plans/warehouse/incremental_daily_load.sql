-- uses: placed_invoices, placed_usage
SELECT 'fact_billing' AS table_name, month, region, count(*) AS fact_rows,
       sum(total_charge)::DECIMAL(24, 4) AS amount,
       sum(amount_paid)::DECIMAL(22, 2) AS amount_paid,
       NULL::DECIMAL(22, 3) AS quantity
FROM placed_invoices WHERE reason IS NULL GROUP BY month, region
UNION ALL
SELECT 'fact_usage', month, region, count(*),
       sum(total_revenue)::DECIMAL(24, 4), NULL, sum(total_quantity)::DECIMAL(22, 3)
FROM placed_usage WHERE reason IS NULL GROUP BY month, region
