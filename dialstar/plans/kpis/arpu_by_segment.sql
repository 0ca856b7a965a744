-- uses: revenue_items, report_months, cleanse_customer
WITH entries AS (
    SELECT month, v.region, v.customer_type, billed, prepaid, 0 AS subscribers
    FROM revenue_items r
    JOIN report_months USING (month)
    JOIN load_dim_customer v
      ON v.customer_id = r.customer_id AND day BETWEEN effective_from AND effective_to
    UNION ALL
    SELECT month, v.region, v.customer_type, 0, 0, 1
    FROM report_months
    JOIN cleanse_customer c
      ON activation_date <= last_day(month) AND coalesce(deactivation_date, month + 1) > month
    JOIN load_dim_customer v ON v.customer_id = c.customer_id AND effective_to >= last_day(month)
    QUALIFY row_number() OVER (PARTITION BY month, c.customer_id ORDER BY effective_from) = 1
)
SELECT month, region, customer_type,
       sum(billed)::DECIMAL(24, 4) AS billed_revenue,
       sum(prepaid)::DECIMAL(24, 4) AS prepaid_revenue,
       sum(billed + prepaid)::DECIMAL(24, 4) AS revenue,
       sum(subscribers)::BIGINT AS active_subscribers,
       revenue::DOUBLE / nullif(active_subscribers, 0) AS arpu
FROM entries
GROUP BY month, region, customer_type
