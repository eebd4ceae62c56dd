-- All raw lines so far. Statements name them `invoice_lines` to apply the rules of the history to them.
SELECT * EXCLUDE (posted_at) FROM {{feed_lines}}
UNION ALL BY NAME
SELECT * FROM invoice_lines
