-- The clean lines with their value.
SELECT * EXCLUDE (fate) REPLACE (coalesce(description, '') AS description)
FROM {{line_fates}}
WHERE fate = 'kept'
