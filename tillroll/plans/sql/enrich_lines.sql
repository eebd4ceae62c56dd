SELECT * EXCLUDE (total_value),
       invoice_date::DATE AS invoice_day,
       replace(strftime(invoice_date, '%H:%M:%S.%f'), '.000000', '') AS time_of_day,
       year(invoice_date)::INT AS year_no,
       month(invoice_date)::INT AS month_no,
       monthname(invoice_date) AS month_name,
       day(invoice_date)::INT AS day_of_month,
       dayname(invoice_date) AS day_name,
       (isodow(invoice_date) - 1)::INT AS day_of_week,
       week(invoice_date)::INT AS iso_week,
       hour(invoice_date)::INT AS hour_of_day,
       total_value
FROM {{valued_lines}}
