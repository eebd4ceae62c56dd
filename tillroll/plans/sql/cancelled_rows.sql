SELECT fate AS line_kind, * EXCLUDE (fate, total_value) REPLACE (coalesce(description, '') AS description)
FROM {{line_fates}}
WHERE fate IN ('cancellation', 'cancelled_purchase')
