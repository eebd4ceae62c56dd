SELECT day_of_week, day_name, count(*)::INT AS week_count, avg(subtotal) AS avg_revenue
FROM (
    SELECT iso_week, day_of_week, day_name, coalesce(sum(total_value), 0) AS subtotal
    FROM {{enrich_lines}}
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
)
GROUP BY day_of_week, day_name
