WITH other AS (
    WITH points AS (SELECT * FROM {{preprocess_box_cox_cbrt}} JOIN {{trim_outliers}} USING (customer_id))
    SELECT customer_id, cluster_id AS box_cox_cluster FROM {{two_means}}
)
SELECT cluster_id AS yeo_johnson_cluster, box_cox_cluster, count(*) AS customer_count,
       customer_count / sum(customer_count) OVER () AS customer_share
FROM {{segment_customers}} JOIN other USING (customer_id)
GROUP BY cluster_id, box_cox_cluster
