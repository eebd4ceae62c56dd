SELECT cluster_id,
       avg(recency) AS recency_mean,
       quantile_cont(recency::DOUBLE, 0.25) AS recency_q1, quantile_cont(recency::DOUBLE, 0.75) AS recency_q3,
       avg(frequency) AS frequency_mean,
       quantile_cont(frequency::DOUBLE, 0.25) AS frequency_q1, quantile_cont(frequency::DOUBLE, 0.75) AS frequency_q3,
       avg(monetary_value) AS monetary_mean,
       quantile_cont(monetary_value, 0.25) AS monetary_q1, quantile_cont(monetary_value, 0.75) AS monetary_q3
FROM {{segment_customers}}
GROUP BY cluster_id
