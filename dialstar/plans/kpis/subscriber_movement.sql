-- uses: report_months, cleanse_customer
WITH lives AS (
    SELECT *, coalesce(deactivation_date, DATE '9999-12-31') AS left_on
    FROM cleanse_customer WHERE left_on >= activation_date
)
SELECT month, region, customer_type,
       count(*) FILTER (activation_date < month) AS opening_base,
       count(*) FILTER (activation_date >= month) AS activated,
       count(*) FILTER (left_on <= last_day(month)) AS deactivated,
       count(*) FILTER (left_on > last_day(month)) AS closing_base
FROM report_months JOIN lives ON activation_date <= last_day(month) AND left_on >= month
GROUP BY month, region, customer_type
