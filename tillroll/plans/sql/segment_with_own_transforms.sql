WITH transformed AS (
    SELECT customer_id, monetary_value, recency::DOUBLE AS r, ln(1 + frequency) AS f, asinh(monetary_value) AS m
    FROM {{trim_outliers}}
),
points AS (
    SELECT *, coalesce((r - means[1]) / nullif(stds[1], 0), 0) AS z_recency,
           coalesce((f - means[2]) / nullif(stds[2], 0), 0) AS z_frequency,
           coalesce((m - means[3]) / nullif(stds[3], 0), 0) AS z_monetary
    FROM (
        SELECT *, (SELECT [avg(r), avg(f), avg(m)] FROM transformed) AS means,
               (SELECT [stddev_pop(r), stddev_pop(f), stddev_pop(m)] FROM transformed) AS stds
        FROM transformed
    )
)
SELECT customer_id, z_recency, z_frequency, z_monetary, cluster_id,
       means[1] + stds[1] * centres[cluster_id + 1][1] AS typical_recency,
       exp(means[2] + stds[2] * centres[cluster_id + 1][2]) - 1 AS typical_frequency,
       sinh(means[3] + stds[3] * centres[cluster_id + 1][3]) AS typical_monetary
FROM {{two_means}}
