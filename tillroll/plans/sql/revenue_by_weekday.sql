SELECT day_of_week, day_name, coalesce(sum(total_value), 0) AS revenue,
       (row_number() OVER (ORDER BY day_name))::INT AS name_position
FROM {{enrich_lines}}
WHERE invoice_date IS NOT NULL
GROUP BY day_of_week, day_name
