-- One row per power family and trimmed customer, with the raw and the standardised features.
SELECT transform_name, customer_id,
       (min(x) FILTER (feature = 'recency'))::BIGINT AS recency,
       (min(x) FILTER (feature = 'frequency'))::BIGINT AS frequency,
       min(x) FILTER (feature = 'monetary_value') AS monetary_value,
       min(z) FILTER (feature = 'recency') AS z_recency,
       min(z) FILTER (feature = 'frequency') AS z_frequency,
       min(z) FILTER (feature = 'monetary_value') AS z_monetary
FROM {{powered_values}}
GROUP BY transform_name, customer_id
