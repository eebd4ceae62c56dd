SELECT customer_id, z_recency, z_frequency, z_monetary FROM {{powered_customers}} WHERE transform_name = 'box_cox'
