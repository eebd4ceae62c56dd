WITH unscored AS {{refreshed_totals}}
SELECT customer_id, recency, frequency, monetary_value, cluster_id, distance FROM {{scored_customers}}
