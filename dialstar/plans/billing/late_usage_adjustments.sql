-- uses: cleanse_billing, latest_usage
WITH invoiced AS (
    SELECT customer_id, date_trunc('month', billing_period_start)::DATE AS month,
           billing_id, invoice_issued_date
    FROM cleanse_billing
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, month ORDER BY invoice_issued_date, billing_id
    ) = 1
), states AS (
    SELECT *, lead(load_date) OVER (PARTITION BY cdr_id ORDER BY load_date) AS superseded_at
    FROM (SELECT DISTINCT * FROM stg_cdr)
), sums AS (
    SELECT *,
           (SELECT coalesce(sum(charge), 0)::DECIMAL(22, 2) FROM states s
            WHERE s.customer_id = i.customer_id AND date_trunc('month', usage_start) = i.month
              AND load_date::DATE <= i.invoice_issued_date
              AND coalesce(superseded_at::DATE > i.invoice_issued_date, true)) AS usage_at_issue,
           (SELECT coalesce(sum(charge), 0)::DECIMAL(22, 2) FROM latest_usage u
            WHERE u.customer_id = i.customer_id AND u.month = i.month) AS usage_now
    FROM invoiced i
)
SELECT *, (usage_now - usage_at_issue)::DECIMAL(22, 2) AS adjustment
FROM sums WHERE usage_now <> usage_at_issue
