WITH lines AS {{line_fates}},
customers AS {{trimming_passes}},
stages (stage_no, stage, rows_in, rows_out) AS (
    SELECT 1, 'null_customer', count(*), count(customer_id) FROM lines
    UNION ALL
    SELECT 2, 'cancellation', count(customer_id), count(*) FILTER (fate IN ('zero_price', 'kept')) FROM lines
    UNION ALL
    SELECT 3, 'zero_price', count(*), count(*) FILTER (fate = 'kept') FROM lines
    WHERE fate IN ('zero_price', 'kept')
    UNION ALL
    SELECT 4, 'recency', count(*), count(*) FILTER (removed_first IS NULL) FROM customers
    UNION ALL
    SELECT 5, 'frequency', count(*), count(*) FILTER (removed_second IS NULL) FROM customers
    WHERE removed_first IS NULL
    UNION ALL
    SELECT 6, 'monetary_value', count(*), count(*) FILTER (removed_by IS NULL) FROM customers
    WHERE removed_second IS NULL
)
SELECT stage_no, stage, rows_in, rows_in - rows_out AS rows_removed, rows_out FROM stages
