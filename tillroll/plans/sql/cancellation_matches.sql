SELECT p.customer_id, p.stock_code, p.quantity,
       c.invoice_no AS cancel_invoice_no, c.invoice_date AS cancel_date,
       p.invoice_no AS purchase_invoice_no, p.invoice_date AS purchase_date
FROM invoice_lines c
JOIN invoice_lines p
  ON c.customer_id = p.customer_id AND c.stock_code = p.stock_code AND c.quantity = -p.quantity::HUGEINT
WHERE c.quantity < 0
