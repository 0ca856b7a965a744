-- Every fact that is revenue. Only an invoice brings its product with it.
-- uses: placed_invoices, placed_usage
SELECT month, invoice_issued_date AS day, customer_id, region, product_id,
       total_charge AS billed, 0 AS prepaid
FROM placed_invoices WHERE reason IS NULL
UNION ALL
SELECT month, usage_date, customer_id, region, NULL, 0, total_revenue
FROM placed_usage WHERE reason IS NULL AND customer_type = 'Prepaid'
