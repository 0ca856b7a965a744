-- uses: cleanse_customer
WITH followed AS (
    SELECT deactivation_date, date_trunc('month', activation_date)::DATE AS cohort_month,
           unnest(generate_series(cohort_month, DATE '2025-08-01', INTERVAL 1 MONTH))::DATE AS month
    FROM cleanse_customer
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
       count(*) AS cohort_size,
       count(*) FILTER (coalesce(deactivation_date > last_day(month), true)) AS retained,
       retained / cohort_size AS retention_rate
FROM followed
GROUP BY cohort_month, month
