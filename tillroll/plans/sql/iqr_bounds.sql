SELECT feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, q3 - q1 AS iqr,
       q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence
FROM {{feature_values}}
WHERE stage = 'all'
GROUP BY feature
