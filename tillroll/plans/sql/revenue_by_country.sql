SELECT country, coalesce(sum(total_value), 0) AS revenue,
       (row_number() OVER (ORDER BY revenue DESC, country))::INT AS sort_position
FROM {{valued_lines}}
WHERE country IS NOT NULL
GROUP BY country
