-- The customer totals over the history and the feed together.
WITH all_lines AS {{history_and_feed}}
SELECT * FROM (WITH invoice_lines AS (SELECT * FROM all_lines) SELECT * FROM {{customer_totals}})
