-- uses: monthly_arpu, monthly_churn_rate, new_subscribers, minutes_of_use, data_usage
SELECT month, a.active_subscribers,
       (SELECT coalesce(sum(n.new_subscribers), 0)::BIGINT
        FROM new_subscribers n WHERE n.month = a.month) AS new_subscribers,
       churned, churn_rate, revenue, arpu, minutes_per_subscriber, megabytes_per_subscriber
FROM monthly_arpu a
JOIN monthly_churn_rate USING (month)
JOIN minutes_of_use USING (month)
JOIN data_usage USING (month)
