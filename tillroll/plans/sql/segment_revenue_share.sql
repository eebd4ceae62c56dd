SELECT coalesce('cluster_' || cluster_id, 'outlier') AS segment, count(DISTINCT customer_id) AS customer_count,
       count(*) AS line_count, coalesce(sum(total_value), 0) AS revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS revenue_share
FROM {{labelled_lines}}
GROUP BY cluster_id
