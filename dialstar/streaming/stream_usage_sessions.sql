WITH marked AS (
    SELECT *, usage_start > lag(usage_start) OVER w + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT customer_id, usage_start FROM stg_cdr)
    WINDOW w AS (PARTITION BY customer_id ORDER BY usage_start)
), numbered AS (
    SELECT *,
           count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY usage_start) AS session
    FROM marked
)
SELECT customer_id, min(usage_start) AS session_start, max(usage_start) AS session_end,
       count(*) AS activities
FROM numbered
GROUP BY customer_id, session
