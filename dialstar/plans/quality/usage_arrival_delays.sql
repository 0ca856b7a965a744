WITH arrivals AS (
    SELECT source_system, charge,
           if(usage_start <= load_date, load_date::DATE - usage_start::DATE, NULL)::INT AS delay_days
    FROM stg_cdr
    QUALIFY row_number() OVER (PARTITION BY cdr_id ORDER BY load_date) = 1
)
SELECT source_system, delay_days, count(*) AS records,
       coalesce(sum(charge), 0)::DECIMAL(24, 4) AS charge,
       CASE WHEN delay_days IS NOT NULL
            THEN sum(count(delay_days)) OVER (PARTITION BY source_system ORDER BY delay_days)
                 / sum(count(delay_days)) OVER (PARTITION BY source_system) END AS share_arrived
FROM arrivals
GROUP BY source_system, delay_days
