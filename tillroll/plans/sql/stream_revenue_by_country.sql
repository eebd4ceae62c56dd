WITH invoice_lines AS {{feed_lines}}
SELECT country, count(*) AS line_count, coalesce(sum(total_value), 0) AS revenue
FROM {{valued_lines}}
WHERE country IS NOT NULL
GROUP BY country
