-- uses: cleanse_customer, latest_usage
SELECT customer_id, max(usage_date) AS last_usage_date,
       (DATE '2025-09-10' - last_usage_date)::INT AS idle_days
FROM cleanse_customer
LEFT JOIN (SELECT * FROM latest_usage WHERE usage_date <= DATE '2025-09-10') USING (customer_id)
WHERE activation_date < DATE '2025-08-11' AND coalesce(deactivation_date > DATE '2025-09-10', true)
GROUP BY customer_id
HAVING count(*) FILTER (usage_date >= DATE '2025-08-11') = 0
