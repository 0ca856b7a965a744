-- uses: placed_invoices
SELECT month, product_id,
       count(*) FILTER (payment_status = 'Paid') AS paid_invoices,
       count(*) FILTER (payment_status = 'Partial') AS partial_invoices,
       count(*) FILTER (payment_status = 'Unpaid') AS unpaid_invoices,
       sum(total_charge)::DECIMAL(22, 2) AS billed,
       sum(amount_paid)::DECIMAL(22, 2) AS collected,
       collected::DOUBLE / nullif(billed, 0) AS collection_rate,
       median(payment_date - invoice_issued_date) FILTER (amount_paid > 0) AS median_days_to_pay
FROM placed_invoices
WHERE reason IS NULL
GROUP BY month, product_id
