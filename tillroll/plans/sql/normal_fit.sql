SELECT transform_name, feature, count(x) AS value_count,
       CASE WHEN transform_name = 'box_cox' AND count(x) > 0 THEN 0 ELSE avg(x) END AS mean_value,
       stddev_pop(x) AS std_value
FROM (SELECT *, unnest(['recency', 'frequency', 'monetary_value']) AS feature
      FROM (VALUES ('box_cox'), ('log'), ('sqrt'), ('cbrt')) t (transform_name))
LEFT JOIN {{transformed_values}} USING (transform_name, feature)
GROUP BY transform_name, feature
