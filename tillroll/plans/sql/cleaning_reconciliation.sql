SELECT coalesce(strftime(invoice_date, '%Y-%m'), 'undated') AS invoice_month, fate,
       count(*) AS line_count, coalesce(sum(total_value), 0) AS total_value
FROM {{line_fates}}
GROUP BY ALL
