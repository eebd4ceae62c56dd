WITH all_lines AS {{history_and_feed}},
refitted AS (WITH invoice_lines AS (SELECT * FROM all_lines) SELECT * FROM {{customer_segments}})
SELECT coalesce(a.segment, 'absent') AS segment_before, coalesce(b.segment, 'absent') AS segment_after,
       count(*) AS customer_count
FROM {{customer_segments}} a FULL JOIN refitted b USING (customer_id)
GROUP BY ALL
