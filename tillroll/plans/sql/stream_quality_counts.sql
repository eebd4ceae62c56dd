SELECT posted_at::DATE AS posted_day, count(*) AS line_count,
       count(*) - count(customer_id) AS null_customers, count(*) - count(description) AS null_descriptions,
       8 * count(*) - count(invoice_no) - count(stock_code) - count(description) - count(quantity)
           - count(invoice_date) - count(unit_price) - count(customer_id) - count(country) AS null_cells,
       count(*) FILTER (quantity < 0) AS negative_quantities, count(*) FILTER (unit_price = 0) AS zero_prices
FROM {{feed_lines}}
GROUP BY posted_day
