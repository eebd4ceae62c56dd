SELECT (row_number() OVER (
           ORDER BY invoice_date, invoice_no, stock_code, description, quantity, unit_price, customer_id, country
       ))::INT AS sort_position, *
FROM invoice_lines
QUALIFY sort_position <= 5
