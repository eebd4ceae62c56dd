SELECT * REPLACE (coalesce(description, '') AS description),
       (quantity::DECIMAL(20, 0) * unit_price)::DECIMAL(33, 4) AS total_value
FROM {{feed_lines}}
WHERE customer_id IS NOT NULL
