-- The name of the segment of every customer who has a clean line.
SELECT customer_id, coalesce('cluster_' || cluster_id, 'outlier') AS segment
FROM {{customer_rfm}} LEFT JOIN {{segment_customers}} USING (customer_id)
