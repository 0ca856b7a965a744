-- uses: placed_invoices, load_dim_customer_product
SELECT ((row_number() OVER (PARTITION BY month, bucket ORDER BY billing_id) - 1) * 1021 + bucket)
           * 65536 + (month - DATE '1970-01-01') + 1 AS billing_sk,
       cust_sk, cust_prod_sk, billing_id, i.customer_id, i.effective_from, cust_prod_id,
       i.product_id, strftime(invoice_issued_date, '%Y%m%d')::INT AS date_sk,
       total_charge, amount_paid, payment_status
FROM (SELECT *, (billing_id % 1021 + 1021) % 1021 AS bucket FROM placed_invoices) i
JOIN load_dim_customer_product USING (cust_sk, cust_prod_id)
WHERE reason IS NULL
