-- uses: cleanse_billing
SELECT billing_id, customer_id, total_charge, amount_paid, payment_status, first_loaded, last_loaded
FROM cleanse_billing
JOIN (
    SELECT billing_id, min(load_date) AS first_loaded, max(load_date) AS last_loaded
    FROM stg_billing GROUP BY ALL
) USING (billing_id)
