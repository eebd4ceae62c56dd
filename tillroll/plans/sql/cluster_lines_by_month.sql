SELECT slot::INT AS month_no, monthname(make_date(2000, slot, 1)) AS month_name, cluster_id,
       count(*) FILTER (month(invoice_date) = slot) AS line_count
FROM (SELECT cluster_id, invoice_date, unnest(generate_series(1, 12)) AS slot FROM {{labelled_lines}})
WHERE cluster_id IS NOT NULL
GROUP BY slot, cluster_id
