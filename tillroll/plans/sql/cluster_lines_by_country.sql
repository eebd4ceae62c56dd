SELECT country, cluster_id, count(*) AS line_count
FROM {{labelled_lines}}
WHERE cluster_id IS NOT NULL AND country IS NOT NULL
GROUP BY ALL
