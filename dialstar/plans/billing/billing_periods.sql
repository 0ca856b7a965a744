-- uses: cleanse_subscription
WITH candidates AS (
    SELECT *, unnest(range(100))::INT AS period_number FROM cleanse_subscription
)
SELECT cust_prod_id, period_number, customer_id, product_id,
       (date_trunc('month', start_date) + to_months(period_number))::DATE AS billing_period_start,
       last_day(billing_period_start) AS billing_period_end,
       billing_period_end + 1 AS invoice_issued_date
FROM candidates
WHERE billing_period_start < least(end_date, DATE '2025-09-10')
