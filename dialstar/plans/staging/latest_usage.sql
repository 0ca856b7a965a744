-- Each usage record's most recently loaded row, with the day and month in which it counts.
SELECT *, usage_start::DATE AS usage_date, date_trunc('month', usage_start)::DATE AS month
FROM stg_cdr
QUALIFY row_number() OVER (PARTITION BY cdr_id ORDER BY load_date DESC) = 1
