WITH cancellations AS (SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL AND quantity < 0)
SELECT * REPLACE (coalesce(description, '') AS description)
FROM invoice_lines l
WHERE customer_id IN (SELECT customer_id FROM cancellations)
  AND EXISTS (SELECT 1 FROM cancellations c WHERE c.stock_code IS NOT DISTINCT FROM l.stock_code)
