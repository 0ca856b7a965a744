-- uses: placed_usage, cleanse_billing
SELECT customer_id, month, sum(total_revenue)::DECIMAL(24, 4) AS unbilled_charge
FROM placed_usage u
WHERE reason IS NULL AND customer_type = 'Postpaid' AND month < DATE '2025-09-01'
  AND NOT EXISTS (
      SELECT * FROM cleanse_billing b
      WHERE b.customer_id = u.customer_id AND date_trunc('month', billing_period_start) = u.month
  )
GROUP BY customer_id, month
HAVING sum(total_revenue) > 0
