WITH stages AS (
    SELECT 'raw' AS stage, count(*) - count(COLUMNS(*)) AS "\0" FROM invoice_lines
    UNION ALL
    SELECT 'handled', count(*) - count(COLUMNS(*))
    FROM (SELECT * REPLACE (coalesce(description, '') AS description) FROM invoice_lines)
    WHERE customer_id IS NOT NULL
)
SELECT *, (sum(null_count) OVER (PARTITION BY stage))::BIGINT AS total_nulls
FROM (UNPIVOT stages ON COLUMNS(* EXCLUDE stage) INTO NAME column_name VALUE null_count)
