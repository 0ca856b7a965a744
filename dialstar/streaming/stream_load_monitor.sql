SELECT load_date::DATE AS load_day, source_system, count(*) AS rows_loaded,
       count(*) FILTER (load_date > usage_start + INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (usage_start > load_date) AS future_rows,
       count(*) FILTER (
           service_id IS NULL OR usage_end IS NULL OR quantity IS NULL OR charge IS NULL
       ) AS incomplete_rows,
       count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM stg_customer)) AS orphan_rows
FROM stg_cdr
GROUP BY 1, 2
