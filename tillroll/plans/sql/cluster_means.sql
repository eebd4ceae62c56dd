SELECT cluster_id, count(*) AS customer_count, avg(recency) AS recency_mean, avg(frequency) AS frequency_mean,
       avg(monetary_value) AS monetary_mean
FROM {{segment_customers}}
GROUP BY cluster_id
