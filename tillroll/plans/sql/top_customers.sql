SELECT (row_number() OVER (ORDER BY monetary_value DESC, customer_id))::INT AS sort_position,
       customer_id, recency, frequency, monetary_value
FROM {{customer_rfm}}
QUALIFY sort_position <= 10
