-- uses: cleanse_customer
WITH lives AS (
    SELECT customer_type, coalesce(deactivation_date <= DATE '2025-09-10', false) AS has_left,
           (least(deactivation_date, DATE '2025-09-10') - activation_date)::INT AS tenure_days
    FROM cleanse_customer
    WHERE activation_date <= DATE '2025-09-10'
      AND coalesce(deactivation_date >= activation_date, true)
), steps AS (
    SELECT DISTINCT customer_type, tenure_days,
           count(*) OVER (PARTITION BY customer_type ORDER BY tenure_days DESC) AS at_risk,
           count(*) FILTER (has_left) OVER (PARTITION BY customer_type, tenure_days) AS churned
    FROM lives
)
SELECT *,
       product(1 - churned / at_risk) OVER (
           PARTITION BY customer_type ORDER BY tenure_days
       ) AS survival
FROM steps
WHERE churned > 0
