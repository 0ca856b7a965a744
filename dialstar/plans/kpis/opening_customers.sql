-- Each month's opening base, customer by customer.
-- uses: report_months, cleanse_customer
SELECT month, customer_id, deactivation_date <= last_day(month) AS leaves
FROM report_months
JOIN cleanse_customer
  ON activation_date < month AND coalesce(deactivation_date, DATE '9999-12-31') >= month
