SELECT customer_id, recency, frequency, monetary_value, reference_date FROM {{customer_totals}}
