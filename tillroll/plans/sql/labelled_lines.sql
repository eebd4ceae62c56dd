-- The clean lines with their calendar columns and their customer's segment.
SELECT l.*, cluster_id FROM {{enrich_lines}} l LEFT JOIN {{segment_customers}} USING (customer_id)
