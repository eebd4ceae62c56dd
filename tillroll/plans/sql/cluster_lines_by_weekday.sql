-- 1 January 2024 was a Monday.
SELECT slot::INT AS day_of_week, dayname(make_date(2024, 1, slot + 1)) AS day_name, cluster_id,
       count(*) FILTER (isodow(invoice_date) - 1 = slot) AS line_count
FROM (SELECT cluster_id, invoice_date, unnest(generate_series(0, 6)) AS slot FROM {{labelled_lines}})
WHERE cluster_id IS NOT NULL
GROUP BY slot, cluster_id
