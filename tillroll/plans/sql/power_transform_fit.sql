SELECT transform_name, feature, count(x) AS value_count, coalesce(min(lambda_value), 1) AS lambda_value,
       min(mean_value) AS mean_value, min(std_value) AS std_value
FROM (SELECT *, unnest(['recency', 'frequency', 'monetary_value']) AS feature
      FROM (VALUES ('box_cox'), ('yeo_johnson')) t (transform_name))
LEFT JOIN {{powered_values}} USING (transform_name, feature)
GROUP BY transform_name, feature
