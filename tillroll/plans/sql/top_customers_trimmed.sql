SELECT (row_number() OVER (ORDER BY monetary_value DESC, customer_id))::INT AS sort_position, *
FROM {{trim_outliers}}
QUALIFY sort_position <= 10
