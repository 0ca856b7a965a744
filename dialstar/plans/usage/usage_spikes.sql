-- uses: latest_usage
WITH days AS (
    SELECT customer_id, usage_date, coalesce(sum(charge), 0)::DECIMAL(24, 4) AS day_charge
    FROM latest_usage GROUP BY ALL
)
SELECT d.customer_id, d.usage_date, d.day_charge, count(*)::INT AS baseline_days,
       sum(b.day_charge)::DOUBLE / count(*) AS baseline_mean
FROM days d
JOIN days b ON b.customer_id = d.customer_id AND d.usage_date - b.usage_date BETWEEN 1 AND 28
GROUP BY d.customer_id, d.usage_date, d.day_charge
HAVING count(*) >= 5 AND sum(b.day_charge) > 0 AND d.day_charge * count(*) >= 5 * sum(b.day_charge)
