-- Every invoice, with its version and assignment or the reason why it cannot be loaded.
-- uses: cleanse_billing, load_dim_customer, placed_assignments
SELECT b.*, c.cust_sk, c.effective_from, c.region, a.cust_prod_id, a.product_id,
       date_trunc('month', b.invoice_issued_date)::DATE AS month,
       CASE WHEN year(b.invoice_issued_date) NOT BETWEEN 2020 AND 2026 THEN 'outside_calendar'
            WHEN c.cust_sk IS NULL THEN 'no_customer'
            WHEN a.cust_prod_id IS NULL THEN 'no_assignment'
       END AS reason
FROM cleanse_billing b
LEFT JOIN load_dim_customer c
       ON c.customer_id = b.customer_id
      AND b.invoice_issued_date BETWEEN c.effective_from AND c.effective_to
LEFT JOIN (SELECT * FROM placed_assignments WHERE reason IS NULL) a
       ON a.customer_id = b.customer_id
      AND b.invoice_issued_date BETWEEN a.start_date AND coalesce(a.end_date, DATE '9999-12-31')
QUALIFY row_number() OVER (
    PARTITION BY b.billing_id ORDER BY a.start_date DESC, a.cust_prod_id DESC
) = 1
