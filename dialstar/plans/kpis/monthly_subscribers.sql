-- uses: report_months, cleanse_customer
SELECT month, count(customer_id) AS active_subscribers
FROM report_months
LEFT JOIN cleanse_customer
       ON activation_date <= last_day(month)
      AND coalesce(deactivation_date, DATE '9999-12-31') > month
GROUP BY month
