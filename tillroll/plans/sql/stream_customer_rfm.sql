WITH invoice_lines AS {{feed_lines}}
SELECT customer_id, last_purchase_day, recency, frequency, monetary_value FROM {{customer_totals}}
