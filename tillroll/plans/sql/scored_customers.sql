-- The rows of `unscored`, which the enclosing statement provides, under the model fitted to the history.
WITH fences AS (
    SELECT DISTINCT recency_fences AS r, frequency_fences AS f, monetary_fences AS m FROM {{trimming_passes}}
),
admitted AS (
    SELECT recency, frequency, monetary_value, unnest([1, 2, 3]) AS axis,
           unnest(['recency', 'frequency', 'monetary_value']) AS feature,
           unnest([recency, frequency, monetary_value]) AS x
    FROM (SELECT DISTINCT recency, frequency, monetary_value FROM unscored)
    JOIN fences ON recency BETWEEN r[1] AND r[2] AND frequency BETWEEN f[1] AND f[2]
               AND monetary_value BETWEEN m[1] AND m[2]
),
scaled AS (
    SELECT recency, frequency, monetary_value, axis, if(x < 0, 2 - lambda_value, lambda_value) AS rate,
           if(x < 0, -1, 1) * if(rate = 0, ln(1 + abs(x)), (pow(1 + abs(x), rate) - 1) / rate) AS y,
           if(std_value = 0, 0, (y - mean_value) / std_value) AS z
    FROM admitted JOIN {{power_transform_fit}} USING (feature)
    WHERE transform_name = 'yeo_johnson'
),
nearest AS (
    SELECT recency, frequency, monetary_value, cluster_id, sqrt(sum(pow(z - centre, 2))) AS distance
    FROM scaled
    JOIN (SELECT cluster_id, unnest([1, 2, 3]) AS axis,
                 unnest([centre_recency, centre_frequency, centre_monetary]) AS centre
          FROM {{segment_model_summary}}) USING (axis)
    GROUP BY recency, frequency, monetary_value, cluster_id
    QUALIFY row_number() OVER (PARTITION BY recency, frequency, monetary_value ORDER BY distance, cluster_id) = 1
)
SELECT unscored.*, cluster_id, distance
FROM unscored LEFT JOIN nearest USING (recency, frequency, monetary_value)
