WITH all_lines AS {{history_and_feed}}
SELECT * FROM (WITH invoice_lines AS (SELECT * FROM all_lines) SELECT * FROM {{clean_transactions}})
