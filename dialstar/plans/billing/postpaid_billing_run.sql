-- uses: postpaid_periods, monthly_usage_charges
SELECT cust_prod_id, p.customer_id, billing_period_start, billing_period_end, invoice_issued_date,
       monthly_fee,
       if(cust_prod_id = min(cust_prod_id) OVER (PARTITION BY p.customer_id, billing_period_start),
          coalesce(charges, 0), 0)::DECIMAL(22, 2) AS usage_charge,
       (monthly_fee + usage_charge)::DECIMAL(22, 2) AS total_charge
FROM postpaid_periods p
LEFT JOIN monthly_usage_charges u ON u.customer_id = p.customer_id AND month = billing_period_start
WHERE p.customer_id IN (SELECT customer_id FROM stg_customer)
