SELECT customer_id, z_frequency,
       if(min(r) OVER () = max(r) OVER (), 0, (r - avg(r) OVER ()) / stddev_pop(r) OVER ()) AS z_recency,
       if(min(m) OVER () = max(m) OVER (), 0, (m - avg(m) OVER ()) / stddev_pop(m) OVER ()) AS z_monetary
FROM (SELECT customer_id, cbrt(recency) AS r, cbrt(monetary_value) AS m FROM {{trim_outliers}} WHERE frequency > 0)
JOIN {{box_cox_features}} USING (customer_id)
