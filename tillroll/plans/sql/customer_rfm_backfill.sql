WITH known AS (
    SELECT month_end, l.*
    FROM (SELECT DISTINCT last_day(invoice_date) AS month_end FROM invoice_lines)
    JOIN invoice_lines l ON invoice_date::DATE <= month_end
    WHERE customer_id IS NOT NULL
)
SELECT month_end, customer_id,
       (max(max(invoice_date::DATE)) OVER (PARTITION BY month_end) + 1 - max(invoice_date::DATE))::BIGINT AS recency,
       count(invoice_no) AS frequency,
       coalesce(sum(quantity::DECIMAL(20, 0) * unit_price), 0)::DOUBLE AS monetary_value
FROM known l
WHERE (quantity < 0 OR unit_price = 0) IS NOT TRUE
  AND NOT EXISTS (SELECT 1 FROM known c
                  WHERE c.quantity < 0 AND c.month_end = l.month_end AND c.customer_id = l.customer_id
                    AND c.stock_code = l.stock_code AND c.quantity = -l.quantity::HUGEINT)
GROUP BY month_end, customer_id
