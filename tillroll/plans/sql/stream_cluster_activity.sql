SELECT date_trunc('hour', invoice_date) AS hour_start, coalesce('cluster_' || cluster_id, 'unlabelled') AS segment,
       count(*) AS line_count, coalesce(sum(total_value), 0) AS gross_value
FROM {{stream_feed_landing}} LEFT JOIN {{segment_customers}} USING (customer_id)
WHERE invoice_date IS NOT NULL AND quantity > 0 AND unit_price IS DISTINCT FROM 0
GROUP BY ALL
