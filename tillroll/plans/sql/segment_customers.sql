SELECT customer_id, recency, frequency, monetary_value, cluster_id FROM {{segment_members}}
