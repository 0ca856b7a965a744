-- uses: monthly_subscribers, placed_usage
SELECT month,
       coalesce(sum(total_quantity), 0)::DECIMAL(22, 3) AS megabytes,
       count(DISTINCT customer_id) AS data_users,
       active_subscribers,
       megabytes::DOUBLE / nullif(active_subscribers, 0) AS megabytes_per_subscriber
FROM monthly_subscribers
LEFT JOIN (SELECT * FROM placed_usage WHERE reason IS NULL AND unit_of_measure = 'MB') USING (month)
GROUP BY month, active_subscribers
