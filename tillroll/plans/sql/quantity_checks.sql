SELECT count(*) AS line_count,
       count(*) FILTER (quantity < 0) AS negative_before,
       count(*) FILTER (fate IN ('zero_price', 'kept') AND quantity <= 0) AS non_positive_after,
       count(*) FILTER (fate = 'zero_price') AS zero_price_after
FROM {{line_fates}}
WHERE customer_id IS NOT NULL
