-- uses: cleanse_billing
WITH lines AS (
    SELECT billing_id, customer_id, invoice_issued_date,
           (total_charge - amount_paid)::DECIMAL(22, 2) AS open_amount,
           sum(open_amount) OVER statement::DECIMAL(22, 2) AS balance,
           count(*) FILTER (open_amount <= 0) OVER statement AS settled_so_far
    FROM cleanse_billing
    WINDOW statement AS (PARTITION BY customer_id ORDER BY invoice_issued_date, billing_id)
)
SELECT * EXCLUDE (settled_so_far),
       count(*) FILTER (open_amount > 0) OVER (
           PARTITION BY customer_id, settled_so_far ORDER BY invoice_issued_date, billing_id
       ) AS unpaid_streak
FROM lines
