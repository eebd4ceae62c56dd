SELECT p.line_id, p.customer_id, p.stock_code, p.quantity, p.invoice_no, p.invoice_date,
       bool_or(c.line_id IS NULL) AS cancelled_in_history
FROM {{feed_lines}} p
JOIN {{history_and_feed}} c
  ON c.customer_id = p.customer_id AND c.stock_code = p.stock_code AND c.quantity = -p.quantity::HUGEINT
WHERE c.quantity < 0
GROUP BY ALL
