-- uses: postpaid_periods, cleanse_billing, monthly_usage_charges
WITH raised AS (
    SELECT customer_id, date_trunc('month', billing_period_start)::DATE AS month,
           sum(total_charge)::DECIMAL(22, 2) AS invoiced
    FROM cleanse_billing GROUP BY ALL
), due AS (
    SELECT customer_id, billing_period_start AS month, sum(monthly_fee) AS monthly_fees
    FROM postpaid_periods GROUP BY ALL
)
SELECT customer_id, month, invoiced, coalesce(monthly_fees, 0)::DECIMAL(22, 2) AS fees,
       charges AS usage_charge, (invoiced - fees - charges)::DECIMAL(22, 2) AS difference
FROM raised
JOIN monthly_usage_charges USING (customer_id, month)
LEFT JOIN due USING (customer_id, month)
WHERE difference <> 0
