-- uses: monthly_subscribers, revenue_items
SELECT month,
       coalesce(sum(billed), 0)::DECIMAL(24, 4) AS billed_revenue,
       coalesce(sum(prepaid), 0)::DECIMAL(24, 4) AS prepaid_revenue,
       coalesce(sum(billed + prepaid), 0)::DECIMAL(24, 4) AS revenue,
       active_subscribers,
       revenue::DOUBLE / nullif(active_subscribers, 0) AS arpu
FROM monthly_subscribers LEFT JOIN revenue_items USING (month)
GROUP BY month, active_subscribers
