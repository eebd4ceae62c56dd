SELECT customer_id,
       CASE WHEN a.customer_id IS NULL THEN 'inserted'
            WHEN b.customer_id IS NULL THEN 'deleted'
            WHEN a.last_purchase_day IS DISTINCT FROM b.last_purchase_day
              OR a.frequency <> b.frequency OR a.revenue <> b.revenue THEN 'updated'
            ELSE 'unchanged' END AS change_type,
       b.recency, b.frequency, b.monetary_value
FROM {{customer_totals}} a FULL JOIN {{refreshed_totals}} b USING (customer_id)
