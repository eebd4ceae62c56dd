SELECT stage, feature, count(*) AS value_count, q1, median(x) AS median_value, q3,
       min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM (
    SELECT *, quantile_cont(x, 0.25) OVER series AS q1, quantile_cont(x, 0.75) OVER series AS q3,
           x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM {{feature_values}}
    WINDOW series AS (PARTITION BY stage, feature)
)
GROUP BY stage, feature, q1, q3
