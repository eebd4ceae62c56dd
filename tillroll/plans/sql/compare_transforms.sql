WITH vals AS {{transformed_values}},
axes AS (
    SELECT transform_name, feature, count(*) AS n, min(x) AS low, max(x) - min(x) AS span,
           avg(x) AS mu, stddev_pop(x) AS sigma,
           2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / pow(n, 1 / 3) AS width,
           least(if(width = 0, floor(sqrt(n)), ceil(span / width)), 50)::INT AS bins
    FROM vals
    GROUP BY transform_name, feature
    HAVING span > 0
),
counts AS (
    SELECT transform_name, feature, least(floor(bins * (x - low) / span + 1e-9) + 1, bins)::INT AS bin_no,
           count(*) AS bin_count
    FROM vals JOIN axes USING (transform_name, feature)
    GROUP BY ALL
)
SELECT transform_name, feature, bin_no,
       low + span * (bin_no - 1) / bins AS bin_low, low + span * bin_no / bins AS bin_high,
       coalesce(bin_count, 0) / n / (span / bins) AS observed_density,
       exp(-pow(((bin_low + bin_high) / 2 - mu) / sigma, 2) / 2) / (sigma * sqrt(2 * pi())) AS normal_density
FROM (SELECT *, unnest(generate_series(1, bins))::INT AS bin_no FROM axes)
LEFT JOIN counts USING (transform_name, feature, bin_no)
