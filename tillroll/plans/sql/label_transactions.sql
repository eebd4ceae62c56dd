SELECT l.*, cluster_id FROM {{clean_transactions}} l LEFT JOIN {{segment_customers}} USING (customer_id)
