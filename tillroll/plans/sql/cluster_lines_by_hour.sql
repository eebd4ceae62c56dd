SELECT hour_of_day, cluster_id, count(*) AS line_count
FROM {{labelled_lines}}
WHERE cluster_id IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY ALL
