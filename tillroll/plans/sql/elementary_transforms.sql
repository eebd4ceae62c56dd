SELECT customer_id, feature, x AS raw_value, ln(CASE WHEN x > 0 THEN x END) AS log_value,
       sqrt(CASE WHEN x >= 0 THEN x END) AS sqrt_value, cbrt(x) AS cbrt_value
FROM {{feature_values}}
WHERE stage = 'trimmed'
