-- uses: postpaid_periods, cleanse_billing
WITH due AS (
    SELECT customer_id, billing_period_start AS month, count(*) AS periods
    FROM postpaid_periods WHERE invoice_issued_date <= DATE '2025-09-10' GROUP BY ALL
), raised AS (
    SELECT customer_id, date_trunc('month', billing_period_start)::DATE AS month, count(*) AS bills
    FROM cleanse_billing GROUP BY ALL
)
SELECT customer_id, month,
       coalesce(periods, 0) AS expected_invoices, coalesce(bills, 0) AS actual_invoices,
       CASE WHEN actual_invoices < expected_invoices THEN 'missing'
            WHEN expected_invoices = 0 THEN 'unexpected'
            ELSE 'surplus' END AS finding
FROM due FULL JOIN raised USING (customer_id, month)
WHERE periods IS DISTINCT FROM bills
