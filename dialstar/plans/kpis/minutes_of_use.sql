-- uses: monthly_subscribers, placed_usage
WITH calls AS (
    SELECT month, total_quantity, service_name ILIKE '%roaming%' AS abroad
    FROM placed_usage WHERE reason IS NULL AND unit_of_measure = 'MIN'
)
SELECT month,
       sum(if(NOT abroad, total_quantity, 0))::DECIMAL(22, 3) AS voice_minutes,
       sum(if(abroad, total_quantity, 0))::DECIMAL(22, 3) AS roaming_minutes,
       active_subscribers,
       voice_minutes::DOUBLE / nullif(active_subscribers, 0) AS minutes_per_subscriber
FROM monthly_subscribers LEFT JOIN calls USING (month)
GROUP BY month, active_subscribers
