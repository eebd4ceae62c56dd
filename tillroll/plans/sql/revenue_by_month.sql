SELECT month_no, month_name, coalesce(sum(total_value), 0) AS revenue,
       (row_number() OVER (ORDER BY month_name))::INT AS name_position
FROM {{enrich_lines}}
WHERE invoice_date IS NOT NULL
GROUP BY month_no, month_name
