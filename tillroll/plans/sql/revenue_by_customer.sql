SELECT customer_id, coalesce(sum(total_value), 0) AS revenue,
       row_number() OVER (ORDER BY revenue DESC, customer_id) AS sort_position
FROM {{valued_lines}}
GROUP BY customer_id
