SELECT billing_id, customer_id, billing_period_start, billing_period_end, total_charge,
       coalesce(amount_paid, 0) AS amount_paid, payment_date, invoice_issued_date,
       CASE WHEN coalesce(amount_paid, 0) >= total_charge THEN 'Paid'
            WHEN coalesce(amount_paid, 0) <= 0 THEN 'Unpaid'
            ELSE 'Partial' END AS payment_status
FROM stg_billing
QUALIFY row_number() OVER (PARTITION BY billing_id ORDER BY load_date DESC) = 1
