-- uses: latest_usage
SELECT customer_id, month, round(coalesce(sum(charge), 0), 2)::DECIMAL(22, 2) AS charges
FROM latest_usage
GROUP BY ALL
