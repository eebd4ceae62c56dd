-- Every raw line with the first cleaning rule that drops it.
SELECT *,
       CASE WHEN customer_id IS NULL THEN 'null_customer'
            WHEN quantity < 0 THEN 'cancellation'
            WHEN EXISTS (SELECT 1 FROM invoice_lines c
                         WHERE c.quantity < 0 AND c.customer_id = l.customer_id
                           AND c.stock_code = l.stock_code AND c.quantity = -l.quantity::HUGEINT)
                THEN 'cancelled_purchase'
            WHEN unit_price = 0 THEN 'zero_price'
            ELSE 'kept' END AS fate,
       (quantity::DECIMAL(20, 0) * unit_price)::DECIMAL(33, 4) AS total_value
FROM invoice_lines l
