-- The RFM features beside the exact totals from which they come.
SELECT *, max(last_purchase_day) OVER () + 1 AS reference_date,
       (reference_date - last_purchase_day)::BIGINT AS recency, revenue::DOUBLE AS monetary_value
FROM (
    SELECT customer_id, max(invoice_date)::DATE AS last_purchase_day, count(invoice_no) AS frequency,
           coalesce(sum(total_value), 0) AS revenue
    FROM {{valued_lines}}
    GROUP BY customer_id
)
