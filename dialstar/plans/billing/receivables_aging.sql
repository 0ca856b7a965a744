-- uses: cleanse_billing
WITH aged AS (
    SELECT *, total_charge - amount_paid AS owed, DATE '2025-09-10' - invoice_issued_date AS age
    FROM cleanse_billing
)
SELECT customer_id, count(*) AS open_invoices, min(invoice_issued_date) AS oldest_issue_date,
       sum(if(age <= 30, owed, 0))::DECIMAL(22, 2) AS owed_0_30,
       sum(if(age BETWEEN 31 AND 60, owed, 0))::DECIMAL(22, 2) AS owed_31_60,
       sum(if(age BETWEEN 61 AND 90, owed, 0))::DECIMAL(22, 2) AS owed_61_90,
       sum(if(age > 90, owed, 0))::DECIMAL(22, 2) AS owed_over_90,
       sum(owed)::DECIMAL(22, 2) AS owed_total
FROM aged
WHERE age >= 0 AND owed > 0
GROUP BY customer_id
