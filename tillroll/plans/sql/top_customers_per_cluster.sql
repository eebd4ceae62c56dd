SELECT cluster_id,
       (row_number() OVER (PARTITION BY cluster_id ORDER BY monetary_value DESC, customer_id))::INT AS sort_position,
       customer_id, recency, frequency, monetary_value
FROM {{segment_customers}}
QUALIFY sort_position <= 3
