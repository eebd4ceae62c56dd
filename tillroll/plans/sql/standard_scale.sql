SELECT customer_id, min(z) FILTER (feature = 'recency') AS z_recency,
       min(z) FILTER (feature = 'frequency') AS z_frequency, min(z) FILTER (feature = 'monetary_value') AS z_monetary
FROM (
    SELECT *, if(min(x) OVER w = max(x) OVER w, 0, (x - avg(x) OVER w) / stddev_pop(x) OVER w) AS z
    FROM {{feature_values}}
    WHERE stage = 'trimmed'
    WINDOW w AS (PARTITION BY feature)
)
GROUP BY customer_id
