WITH coordinates AS (
    SELECT cluster_id, customer_count, unnest(['recency', 'frequency', 'monetary_value']) AS feature,
           unnest([centre_recency, centre_frequency, centre_monetary]) AS z
    FROM {{segment_model_summary}}
),
unscaled AS (
    SELECT *, mean_value + z * std_value AS y, if(y < 0, 2 - lambda_value, lambda_value) AS rate,
           sign(y) * (if(rate = 0, exp(abs(y)), pow(1 + rate * abs(y), 1 / rate)) - 1) AS x
    FROM coordinates JOIN {{power_transform_fit}} USING (feature)
    WHERE transform_name = 'yeo_johnson'
)
SELECT cluster_id, customer_count, min(x) FILTER (feature = 'recency') AS recency,
       min(x) FILTER (feature = 'frequency') AS frequency,
       min(x) FILTER (feature = 'monetary_value') AS monetary_value
FROM unscaled
GROUP BY cluster_id, customer_count
