-- uses: latest_usage
WITH edges AS (
    SELECT service_id, unnest([usage_start, usage_end]) AS moment, unnest([1, -1]) AS change
    FROM latest_usage WHERE usage_end > usage_start
), starts AS (
    SELECT service_id, moment::DATE AS usage_date,
           sum(change) OVER (PARTITION BY service_id ORDER BY moment)::BIGINT AS peak_open,
           moment AS peak_at
    FROM edges
    QUALIFY change = 1
)
SELECT * FROM starts
QUALIFY row_number() OVER (
    PARTITION BY service_id, usage_date ORDER BY peak_open DESC, peak_at
) = 1
