-- Every customer with the fences of the three passes, and the pass that removes the customer, if any.
WITH first_pass AS (
    SELECT * EXCLUDE (q), [q[1] - 1.5 * (q[2] - q[1]), q[2] + 1.5 * (q[2] - q[1])] AS recency_fences,
           if(recency BETWEEN recency_fences[1] AND recency_fences[2], NULL, 'recency') AS removed_first
    FROM (SELECT *, quantile_cont(recency::DOUBLE, [0.25, 0.75]) OVER () AS q FROM {{customer_rfm}})
),
second_pass AS (
    SELECT * EXCLUDE (q), [q[1] - 1.5 * (q[2] - q[1]), q[2] + 1.5 * (q[2] - q[1])] AS frequency_fences,
           coalesce(removed_first,
                    if(frequency BETWEEN frequency_fences[1] AND frequency_fences[2], NULL, 'frequency')
           ) AS removed_second
    FROM (SELECT *, quantile_cont(frequency::DOUBLE, [0.25, 0.75]) FILTER (removed_first IS NULL) OVER () AS q
          FROM first_pass)
)
SELECT * EXCLUDE (q), [q[1] - 1.5 * (q[2] - q[1]), q[2] + 1.5 * (q[2] - q[1])] AS monetary_fences,
       coalesce(removed_second,
                if(monetary_value BETWEEN monetary_fences[1] AND monetary_fences[2], NULL, 'monetary_value')
       ) AS removed_by
FROM (SELECT *, quantile_cont(monetary_value, [0.25, 0.75]) FILTER (removed_second IS NULL) OVER () AS q
      FROM second_pass)
