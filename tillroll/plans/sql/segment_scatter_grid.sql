WITH members AS (
    SELECT *, min(recency) OVER () AS r0, max(recency) OVER () - r0 AS r_span,
           min(frequency) OVER () AS f0, max(frequency) OVER () - f0 AS f_span,
           min(monetary_value) OVER () AS m0, max(monetary_value) OVER () - m0 AS m_span
    FROM {{segment_customers}}
)
SELECT cluster_id,
       if(r_span = 0, 1, least(floor(20 * (recency - r0) / r_span + 1e-9) + 1, 20))::INT AS recency_bin,
       if(f_span = 0, 1, least(floor(20 * (frequency - f0) / f_span + 1e-9) + 1, 20))::INT AS frequency_bin,
       if(m_span = 0, 1, least(floor(20 * (monetary_value - m0) / m_span + 1e-9) + 1, 20))::INT AS monetary_value_bin,
       count(*) AS customer_count, avg(recency) AS recency, avg(frequency) AS frequency,
       avg(monetary_value) AS monetary_value
FROM members
GROUP BY 1, 2, 3, 4
