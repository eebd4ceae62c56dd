SELECT row_number() OVER (ORDER BY quantity, customer_id, stock_code NULLS LAST) AS sort_position,
       customer_id, stock_code, quantity
FROM invoice_lines
WHERE customer_id IS NOT NULL AND quantity < 0
