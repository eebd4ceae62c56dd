WITH unscored AS {{customer_rfm_backfill}}
SELECT month_end, coalesce('cluster_' || cluster_id, 'outlier') AS segment, count(*) AS customer_count,
       avg(recency) AS recency_mean, avg(frequency) AS frequency_mean, avg(monetary_value) AS monetary_mean
FROM {{scored_customers}}
GROUP BY month_end, cluster_id
