WITH vals AS {{feature_values}},
axes AS (
    SELECT stage, feature, min(x) AS low, max(x) AS high, stddev_samp(x) * pow(count(*), -0.2) AS bandwidth
    FROM vals
    GROUP BY stage, feature
    HAVING low < high
),
grid AS (
    SELECT *, low + (high - low) * (point_no - 1) / 199 AS grid_value
    FROM (SELECT *, unnest(generate_series(1, 200))::INT AS point_no FROM axes)
)
SELECT * REPLACE (if(density < 1e-200, 0, density) AS density)
FROM (
    SELECT stage, feature, point_no, grid_value, bandwidth,
           avg(exp(-pow((grid_value - x) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
    FROM grid JOIN vals USING (stage, feature)
    GROUP BY stage, feature, point_no, grid_value, bandwidth
)
