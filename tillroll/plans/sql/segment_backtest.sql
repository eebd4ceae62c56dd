WITH later AS (
    SELECT customer_id, count(*) AS lines, sum(quantity::DECIMAL(20, 0) * unit_price) AS value
    FROM {{merge_feed_into_clean_lines}}
    WHERE line_id IS NOT NULL
    GROUP BY customer_id
)
SELECT coalesce(s.segment, 'new') AS segment, count(*) AS customer_count, count(lines) AS buyer_count,
       buyer_count / customer_count AS buyer_share, coalesce(sum(lines), 0)::BIGINT AS line_count,
       coalesce(sum(value), 0) AS revenue, revenue::DOUBLE / customer_count AS revenue_per_customer
FROM {{customer_segments}} s FULL JOIN later USING (customer_id)
GROUP BY s.segment
