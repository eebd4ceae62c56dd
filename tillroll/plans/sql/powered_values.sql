-- Each usable trimmed value under its family's best power. The search, in units of 0.0001, covers powers
-- from -10 to 10 and narrows tenfold around the best of 21 candidates each time.
WITH RECURSIVE usable AS (
    SELECT *, CASE WHEN transform_name = 'box_cox' THEN x ELSE 1 + abs(x) END AS base, if(x < 0, -1, 1) AS side
    FROM (SELECT *, unnest(['box_cox', 'yeo_johnson']) AS transform_name FROM {{feature_values}})
    WHERE stage = 'trimmed' AND (x > 0 OR transform_name = 'yeo_johnson')
),
search (transform_name, feature, best, stride) AS (
    SELECT transform_name, feature, 0::BIGINT, 10000 FROM usable GROUP BY 1, 2 HAVING min(x) < max(x)
    UNION ALL
    SELECT transform_name, feature, arg_max(step, likelihood), stride // 10
    FROM (
        SELECT transform_name, feature, step, stride,
               (step / 1e4 - 1) * sum(side * ln(base)) - count(*) / 2 * ln(nullif(var_pop(y), 0)) AS likelihood
        FROM (
            SELECT *, if(x < 0, 2 - step / 1e4, step / 1e4) AS rate,
                   side * if(rate = 0, ln(base), (pow(base, rate) - 1) / rate) AS y
            FROM (SELECT *, best + stride * unnest(generate_series(-10, 10)) AS step FROM search WHERE stride > 0)
            JOIN usable USING (transform_name, feature)
        )
        GROUP BY transform_name, feature, step, stride
        HAVING stddev_pop(y) > 1e-11 * abs(avg(y))
    )
    GROUP BY transform_name, feature, stride
),
powered AS (
    SELECT *, coalesce(best / 1e4, 1) AS lambda_value, if(x < 0, 2 - lambda_value, lambda_value) AS rate,
           side * if(rate = 0, ln(base), (pow(base, rate) - 1) / rate) AS y
    FROM usable LEFT JOIN (SELECT * FROM search WHERE stride = 0) USING (transform_name, feature)
)
SELECT transform_name, feature, customer_id, x, lambda_value, avg(y) OVER series AS mean_value,
       if(min(x) OVER series = max(x) OVER series, 0, stddev_pop(y) OVER series) AS std_value,
       if(std_value = 0, 0, (y - mean_value) / std_value) AS z
FROM powered
WINDOW series AS (PARTITION BY transform_name, feature)
