WITH removed AS (
    SELECT *, fate = 'cancellation' AS is_return,
           EXISTS (SELECT 1 FROM invoice_lines p
                   WHERE p.customer_id = l.customer_id AND p.stock_code = l.stock_code
                     AND p.quantity = -l.quantity::HUGEINT) AS is_matched
    FROM {{line_fates}} l
    WHERE fate IN ('cancellation', 'cancelled_purchase') AND stock_code IS NOT NULL
)
SELECT stock_code,
       count(*) FILTER (is_return) AS cancellation_count,
       count(*) FILTER (is_return AND NOT is_matched) AS unmatched_count,
       (-sum(quantity) FILTER (is_return))::BIGINT AS units_returned,
       count(*) FILTER (NOT is_return) AS purchases_removed,
       coalesce(sum(quantity) FILTER (NOT is_return), 0)::BIGINT AS units_removed,
       coalesce(sum(total_value) FILTER (NOT is_return), 0) AS value_removed
FROM removed
GROUP BY stock_code
