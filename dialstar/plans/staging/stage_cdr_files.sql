WITH split AS (
    SELECT *, [trim(piece, ' ') FOR piece IN string_split(line_text, '|')] AS f
    FROM cdr_export
), checked AS (
    SELECT *,
           CASE WHEN f[1] = 'cdr_id' THEN 'header'
                WHEN line_text IS NULL OR len(f) <> 7 THEN 'field_count'
                WHEN list_contains(f, '') THEN 'missing'
                WHEN NOT regexp_full_match(
                         array_to_string(f, '|') || '|',
                         '(\d{1,18}\|){3}'
                         || '(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\|){2}'
                         || '(-?\d+(\.\d+)?\|){2}')
                     OR coalesce(year(try_cast(f[4] AS TIMESTAMP)), 0) < 1
                     OR coalesce(year(try_cast(f[5] AS TIMESTAMP)), 0) < 1 THEN 'format'
                WHEN try_cast(f[6] AS DECIMAL(12, 3)) IS NULL
                     OR try_cast(f[7] AS DECIMAL(10, 4)) IS NULL THEN 'overflow'
                ELSE 'ok' END AS status
    FROM split
), accepted AS (
    SELECT *, CASE WHEN status = 'ok' THEN f END AS v FROM checked
)
SELECT line_id, status,
       v[1]::BIGINT AS cdr_id, v[2]::BIGINT AS customer_id, v[3]::BIGINT AS service_id,
       v[4]::TIMESTAMP AS usage_start, v[5]::TIMESTAMP AS usage_end,
       v[6]::DECIMAL(12, 3) AS quantity, v[7]::DECIMAL(10, 4) AS charge,
       received_at AS load_date, file_name AS source_system
FROM accepted
