SELECT customer_id, recency, frequency, monetary_value FROM {{trimming_passes}} WHERE removed_by IS NULL
