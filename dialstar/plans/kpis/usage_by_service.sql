-- uses: placed_usage
SELECT month, service_id, service_name, unit_of_measure, region,
       count(DISTINCT customer_id) AS users,
       sum(total_quantity)::DECIMAL(22, 3) AS quantity,
       sum(total_revenue)::DECIMAL(24, 4) AS charges,
       charges::DOUBLE / nullif(quantity, 0) AS charge_per_unit
FROM placed_usage
WHERE reason IS NULL
GROUP BY month, service_id, service_name, unit_of_measure, region
